"""Removal of repeated byte strings against brute force, on small made-up texts."""

import random

import pytest

from staffline.llm import repeated_bytes

DOCS = "doc_id long, text string"


def expected(rows, least):
    """Removed places per document, by looking up every string."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - least + 1):
            string = data[k:k + least]
            if string in seen:
                gone[k:k + least] = b"\1" * least
            seen.add(string)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts(rng):
    word = lambda: "".join(rng.choices("abcdé漢 ", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(10, 60)) for _ in range(6)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 700, "ab" * 300, "y" + "x" * 150, "theashed " * 25,
             "a bc " * 40 + "d"]
    for _ in range(80):
        parts = [rng.choice([*passages, prose(12), prose(3)]) for _ in range(rng.randint(1, 6))]
        text = rng.choice(["", " "]).join(parts)
        if rng.random() < .5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts.append(text)
    return texts + texts[20:30]


@pytest.mark.parametrize("least,group", [(100, None), (64, None), (100, 3)])
def test_repeated_strings_go(spark, monkeypatch, least, group):
    if group:          # nearly every group counts as too large for one task
        monkeypatch.setattr(repeated_bytes, "GROUP", group)
        monkeypatch.setattr(repeated_bytes, "common_anchors", lambda every: [r.anchor for r in every.select("anchor").distinct().collect()])
    rows = list(enumerate(made_up_texts(random.Random(least))))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeated_bytes.remove_repeats(spark.createDataFrame(rows, DOCS), least).collect()}
    assert got == expected(rows, least)


def test_long_texts_are_cut_in_blocks(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK", 300)
    texts = [bytes(random.Random(3).choices(b"abc", k=n)) for n in (99, 100, 399, 400, 2000, 40)]
    led = {}
    for numbers, starts, counts, anchors, *_ in repeated_bytes.cut(texts, 100):
        for n, start, count, anchor in zip(*(a.tolist() for a in (numbers, starts, counts, anchors))):
            for k in range(start, start + count):
                assert (n, k) not in led
                led[n, k] = anchor
    assert set(led) == {(n, k) for n, t in enumerate(texts) for k in range(len(t) - 99)}


def test_odd_rows(spark):
    text, other = "".join(map(str, range(100))), "".join(map(str, range(50, 150)))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, other), (None, None)]
    got = [(r.doc_id, r.n_bytes, r.n_removed) for r in
           repeated_bytes.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()]
    size = len(text)
    assert sorted(got, key=str) == sorted([(None, size, 0), (1, size, 0), (1, size, 0), (2, size, size),
                                           (2, len(other), 100), (None, 0, 0)], key=str)
    assert repeated_bytes.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_every_place_of_a_maximal_repeat_is_found():
    least, rng = 40, random.Random(9)
    texts = [bytes(rng.choices(b"ab", k=300)) for _ in range(3)]
    texts = [texts[0], texts[1][:100] + texts[0][50:200] + texts[2][:60], texts[0][80:220], texts[1][:90]]
    data = [t[:repeated_bytes.RUN + least - 1] for t in texts]
    piece, offset, found = repeated_bytes.repeated_strings([len(d) - least + 1 for d in data], data, least)
    assert found
    for length, begin, end in found:
        places = sorted(zip(piece[begin:end].tolist(), offset[begin:end].tolist()))
        string = data[places[0][0]][places[0][1]:][:length]
        assert places == [(p, o) for p, d in enumerate(data) for o in range(len(d) - least + 1)
                          if d[o:o + length] == string]
