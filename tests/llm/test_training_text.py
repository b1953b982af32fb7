"""Turn repair and fill-in-the-middle against brute force, on small made-up rows."""

import hashlib
import itertools
import random
import re

import pytest

from staffline.llm import fill_in_middle, jobs, turn_repair

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost, edits and repaired lines by trying every sequence of edits with up to two insertions
    at each place."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(turn_repair.fault_of(text, (role, text) in seen))
        seen.add((role, text))
    best = None
    gaps = [[(), ("u",), ("a",), ("u", "a"), ("a", "u")]] * (len(turns) + 1)
    for added in itertools.product(*gaps):
        for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "u", "a"]
                                         for f in faults]):
            cost, audit, initials, lines = 0, "", "", []
            for i, extra in enumerate(added):
                cost += 3 * len(extra)
                audit += "I" * len(extra)
                initials += "".join(extra)
                lines += [f"{turn_repair.ROLES[r]}:" for r in extra]
                if i < len(turns):
                    _, role, text = turns[i]
                    edit = edits[i]
                    audit += edit if edit in "DK" else "R"
                    cost += {"D": 4, "K": 0}.get(edit, 3) + (3 if faults[i] == "truncated" and edit != "D" else 0)
                    if edit != "D":
                        role = turn_repair.ROLES.get(edit, role)
                        initials += role[:1]
                        lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, "\n".join(lines))
    return best


def test_repair_is_the_cheapest(spark):
    rng = random.Random(4)
    # Made-up turns: odd roles, blanks, copies and unfinished sentences.
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "tool"]),
             rng.choice(["Hi.", "Why?", "and then", " \t", f"No {t}!", f"No {t}."]))
            for c in range(60) for t in range(c % 4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256)
           for r in jobs.repaired_conversations(turns, ids).collect()}
    assert len(got) == 60
    for c in range(60):
        cost, audit, text = cheapest(sorted(r[1:] for r in rows if r[0] == c))
        assert got[c] == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repair_of_odd_conversations(spark):
    rows = [(1, None, None, "x."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 9, "assistant", "Yes."),
            (None, 1, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
           for r in jobs.repaired_conversations(turns, turns).collect()}
    # The turn without a role could also become a user turn before an inserted one; deleting is cheaper.
    assert got == {1: (6, 0, 1, 0, 2, 8, "DKDK"), None: (0, 1, 0, 0, 0, 4, "D")}
    assert jobs.repaired_conversations(turns.limit(0), turns.limit(0)).count() == 0


def test_repair_holds_only_open_turns():
    search, waiting, most = turn_repair.Repair(), 0, 0
    for n in range(50_000):
        waiting += 1 - len(search.add("ua"[n % 2] if n % 7 else "u", None, (n, "", "", None)))
        most = max(most, waiting)
    assert most < 50
    found, _ = search.finish()
    assert len(found) == waiting


def test_long_ties_are_compared_whole():
    """Against a search that carries every way's edits as text; many turns of one role tie for long."""
    rng = random.Random(5)
    for _ in range(200):
        roles = rng.choices("uas", [8, 2, 1], k=rng.randint(1, 60))
        search, ways = turn_repair.Repair(), {"": (0, "")}
        found = [step for k, role in enumerate(roles) for step in search.add(role, None, (k, "", "", None))]
        rest, added = search.finish()
        for role in roles:
            after = {}
            for state, (cost, text) in ways.items():
                for more, edits, start, to, _ in turn_repair.moves(role, None):
                    if start == state:
                        after[to] = min(after.get(to, (10 ** 9,)), (cost + more, text + edits))
            ways = after
        ends = [(cost + 3 * len(more), text + "I" * len(more)) for state, (cost, text) in ways.items()
                for more, end in turn_repair.insertions(state) if end in turn_repair.COMPLETE]
        assert "".join(s[0] for s in found + rest) + "I" * len(added) == min(ends)[1]


TEXTS = ["", None, "a", " ", "  a b  ", "é ü\n\n漢字 😀x y", "has <S> inside", "one two  three\tfour", "\n\nx y z "]


@pytest.mark.parametrize("by_character", [False, True])
def test_fill_in_middle_round_trip(spark, by_character):
    fmt = fill_in_middle.MiddleFormat(rearranged=90, suffix_first=50)
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = fill_in_middle.fill_in_middle(docs, fmt, by_character).withColumn("back", fill_in_middle.restored(fmt))
    forms = set()
    for r in out.collect():
        text = rows[r.doc_id][1] or ""
        units = list(text) if by_character else re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        a, b, form, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        forms.add(r.form)
        assert (r.n, r.back) == (len(units), text)
        if not text or "<S>" in text or form % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
        else:
            want = {"spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}
            assert r.form == ("spm" if order % 100 < 50 else "psm")
            assert (r.output, r.prefix_chars, r.middle_chars) == (want[r.form], len(prefix), len(middle))
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        fill_in_middle.MiddleFormat(prefix="<<P>")
