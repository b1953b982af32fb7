"""Find licence texts and notices by comparing them to templates.

Text is normalised to lower-case words without punctuation. A passage and a template are compared
by the Dice coefficient of their word bigrams. Passages are windows of words anywhere in the text,
within a line or across lines, that begin and end with a bigram of the template; a window shorter
than the template counts as long as it, so that a notice's common beginning alone is no match.
Single lines, and runs of neighbouring lines that are mostly made of template bigrams, are also
compared as they are, which finds shortened notices. Of matches that overlap, the one that shares
most with its template is reported.

Null and empty texts hold no licence; repeated rows give equal rows; empty tables an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.llm.license_texts import templates

PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
WORD = re.compile(rb"\S+")
CLOSING = re.compile(rb"[!-/:-@\[-`{-~]*")


def normalised(text: str) -> bytes:
    """Lower-case words and blanks, each at its place in the UTF-8 text."""
    return text.encode("utf-8", "surrogatepass").lower().translate(PUNCTUATION)


def bigrams(text: str) -> Counter:
    words = normalised(text).split()
    return Counter(zip(words, words[1:]))


class Templates:
    """Templates by size, and which of them have a bigram."""

    def __init__(self, named: list[tuple[str, str]], threshold: float):
        found = sorted(((sum(b.values()), name, b) for name, text in named
                        if (b := bigrams(text))), key=lambda t: t[:2])
        self.sizes = [n for n, _, _ in found]
        self.found, self.threshold = found, threshold
        self.known: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        # Words of a template that name its licence, as "mit" or the version; a window must hold them.
        self.naming = []
        for k, (_, name, pairs) in enumerate(found):
            self.naming.append({w for pair in pairs for w in pair} & set(normalised(name).split()))
            for pair in pairs:
                self.known[pair].append(k)

    def best(self, own: Counter, n: int) -> tuple[float, str, int]:
        """The closest template within the size bounds to a passage of ``n`` bigrams, of which
        ``own`` are known: its Dice coefficient, name and number of shared bigrams."""
        t = self.threshold
        top = (0.0, "", 0)
        for size, name, other in self.found[bisect_left(self.sizes, n * t / (2 - t) - 1e-9):
                                            bisect_right(self.sizes, n * (2 - t) / t + 1e-9)]:
            shared = sum(min(k, other[pair]) for pair, k in own.items() if pair in other)
            top = max(top, (2 * shared / (n + size), name, shared))
        return top

    def windows(self, k: int, hits: list[tuple[int, tuple[bytes, bytes]]]):
        """Dice coefficient, name, shared bigrams, first and last word of every window that matches
        template ``k``, from the places of its bigrams."""
        size, name, other = self.found[k]
        least = max(1, int(np.ceil(size * self.threshold - 1e-9)))
        longest = size * (2 - self.threshold) / self.threshold + 1e-9
        at = np.array([i for i, _ in hits])
        for a in np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] < longest).tolist():
            start, first = hits[a]
            left, shared, words = dict(other), 0, set()
            for b in range(a, len(hits)):
                end, pair = hits[b]
                if end - start + 1 > longest or b > a and pair == first and other[pair] == 1:
                    break                    # the window without its first bigram shares as much
                if not left[pair]:
                    continue
                left[pair] -= 1
                shared += 1
                words.update(pair)
                dice = 2 * shared / (max(end - start + 1, size) + size)
                if shared >= least and dice >= self.threshold and self.naming[k] <= words:
                    yield dice, name, shared, start, end + 1

    def scan(self, text: str) -> list[tuple[str, float, int, int, str]]:
        """Licence, Dice coefficient, first and last line, and wording of every match."""
        lines = normalised(text).split(b"\n")
        begin, count, last = [], 0, []       # number of each line's first word
        hits: list[tuple[int, tuple[bytes, bytes]]] = []
        runs: list[list[int]] = []           # neighbouring lines that look like a licence
        for n, line in enumerate(lines):
            words = line.split()
            begin.append(count)
            if not words:
                continue
            pairs = last + words
            own = [(i, pair) for i, pair in enumerate(zip(pairs, pairs[1:]), count - len(last))
                   if pair in self.known]
            count += len(words)
            last = words[-1:]
            if own:
                hits += own
                shared = len(own) - (own[0][0] < begin[n])
                if shared and 2 * shared >= len(words) - 1:
                    if runs and runs[-1][-1] == n - 1:
                        runs[-1].append(n)
                    else:
                        runs.append([n])
        if not hits:
            return []
        begin.append(count)

        found = []
        for run in runs:
            for first, end in {(run[0], run[-1]), *zip(run, run)}:
                start, stop = begin[first], begin[end + 1] - 1
                if stop - start <= self.sizes[-1] * (2 - self.threshold) / self.threshold + 1e-9:
                    own = hits[bisect_left(hits, (start,)):bisect_left(hits, (stop,))]
                    dice, name, shared = self.best(Counter(pair for _, pair in own), stop - start)
                    if dice >= self.threshold:
                        found.append((dice, name, shared, start, stop))
        places = defaultdict(list)
        for hit in hits:
            for k in self.known[hit[1]]:
                places[k].append(hit)
        for k, own in places.items():
            if len(own) >= self.threshold * self.sizes[k] - 1e-9:
                found += self.windows(k, own)

        starts, ends, matches = [], [], []   # of what is reported, in order
        for dice, name, shared, start, stop in sorted(found, key=lambda m: (m[0] * m[2], m), reverse=True):
            at = bisect_left(ends, start)
            if at == len(starts) or starts[at] > stop:
                starts.insert(at, start)
                ends.insert(at, stop)
                matches.insert(at, (name, dice))
        if not matches:
            return []
        raw = text.encode("utf-8", "surrogatepass")
        offsets = [0, *accumulate(len(line) + 1 for line in lines)]
        read, spans = -1, []                 # the line whose words were located last

        def locate(word: int) -> tuple[int, int, int]:
            nonlocal read, spans
            line = bisect_right(begin, word) - 1
            if line != read:
                read, spans = line, [m.span() for m in WORD.finditer(lines[line])]
            return line, *(offsets[line] + x for x in spans[word - begin[line]])

        out = []
        for (name, dice), start, stop in zip(matches, starts, ends):
            first, left, _ = locate(start)
            end, _, right = locate(stop)
            passage = raw[left:CLOSING.match(raw, right).end()].decode("utf-8", "surrogatepass")
            out.append((name, dice, first + 1, end + 1, passage))
        return out


def scan_licenses(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text", named: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per licence passage: ``id_col``, ``license``, ``dice``, ``first_line``, ``last_line``
    (from 1) and ``passage``."""
    known = Templates(named or templates(), threshold)

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                out = [(i, *match) for i, text in zip(batch.column(0).to_pylist(),
                                                      batch.column(1).to_pylist())
                       for match in known.scan(text)]
                yield [list(c) for c in zip(*out)] if out else [[]] * 6

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField("license", StringType()), StructField("dice", DoubleType()),
                         StructField("first_line", LongType()), StructField("last_line", LongType()),
                         StructField("passage", StringType())])
    return map_batches(keyed_text(docs, id_col, text_col), schema, rows)
