"""Deduplication and decontamination against brute force, on small made-up rows."""

import gc
import random
import weakref
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from staffline.llm import decontamination, exact_dedup, line_dedup, simhash
from staffline.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_exact_duplicates(spark):
    rng = random.Random(1)
    long = prose(rng, 3000)
    texts = ["a b", "a\t\n b", " a b", "", None, long, long + "x", long, "a b ", "\n", " "] + ["same text"] * 40
    want = defaultdict(list)
    for i, t in enumerate(texts):
        want[exact_dedup.normalise(t or "")].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    assert got == {i: (min(g), len(g), i == min(g)) for g in want.values() for i in g}
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_exact_duplicates_with_repeated_ids(spark):
    rows = [(1, "x y"), (2, "x  y"), (2, "x y"), (2, "z"), (3, "z"), (4, "z"), (4, "z"), (None, "z"),
            (5, "w"), (5, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept)
                 for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (1, 1, 3, True), (2, 1, 3, False), (2, 1, 3, False), (2, 2, 4, True),
                   (3, 2, 4, False), (4, 2, 4, False), (4, 2, 4, False), (5, 5, 1, True), (5, 5, 1, True)]


def test_fingerprints_combine_and_collisions_are_told_apart(spark):
    data = bytes(random.Random(2).randbytes(10_000))
    for cut in (0, 1, 4096, 9_999):
        left, right = (divmod(exact_dedup.fingerprint(p), 1 << 31) for p in (data[:cut], data[cut:]))
        whole = exact_dedup.combine(left, right, len(data) - cut)
        assert whole[0] << 31 | whole[1] == exact_dedup.fingerprint(data)
    # Made up for the test: different texts under one fingerprint.
    rows = [(i, 5, 1, bytearray(b), 0) for i, b in enumerate([b"x", b"y", b"x", b"y"])]
    df = spark.createDataFrame(rows, "id long, print long, size long, data binary, salt long")
    found = exact_dedup.resolve(df, ["print", "size", "salt"]).select("id", "first").collect()
    assert {tuple(r) for r in found} == {(0, 0), (1, 1), (2, 0), (3, 1)}


def test_lines_repeated_in_three_documents(spark):
    rng = random.Random(3)
    shared = [prose(rng, 6) for _ in range(5)]
    texts = ["\n".join(rng.choices([*shared, "short", "", "  " + shared[0].upper(), prose(rng, 8)], k=6))
             for _ in range(40)] + [None, ""]
    holders = defaultdict(set)
    clean = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(clean(line)) >= 20:
                holders[clean(line)].add(i)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
           for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[clean(x)]) < 3 or i == max(holders[clean(x)])]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_line_runs_stay_in_their_buckets(spark, scratch):
    rng = random.Random(9)
    store, held = line_dedup.LineRuns(spark, scratch), defaultdict(set)
    for batch in range(7):
        rows = {(rng.randrange(60), f"{batch}-{rng.randrange(5)}") for _ in range(40)}
        for key, doc in rows:
            held[key].add(doc)
        df = spark.createDataFrame([(bytes([k]), d) for k, d in rows], "key binary, id string")
        store.add(df.groupBy("key").agg(F.countDistinct("id").alias("n_docs"), F.max("id").alias("last")))
    got = {r.key[0]: r["last"] for r in store.repeated(3).collect()}
    assert got == {k: max(d) for k, d in held.items() if len(d) >= 3}
    keys = [r.key for run in store.runs() for r in run.collect()]
    assert len(keys) == len(set(map(bytes, keys))) == len(held) and len(store.runs()) < 7
    one, *others = store.runs()
    joined = one.hint("merge").join(others[0].hint("merge"), "key", "left_anti")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_of_documents_with_text_ids(spark):
    line = "a line that four documents share"
    docs = spark.createDataFrame([(i, f"{i}\n{line}") for i in ("b", "a", "d", "c")], "doc_id string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {"a": "a", "b": "b", "c": "c", "d": f"d\n{line}"}


def test_cleaned_documents_keep_rows_and_columns(spark):
    line = "a line that three documents share"
    rows = [(1, f"{line}\none", 10), (1, f"{line}\none", 10), (2, f"two\n{line}", 20), (3, line, 30),
            (None, line, 40), (4, None, 50)]
    docs = spark.createDataFrame(rows, "id long, text string, drop long")
    got = line_dedup.clean_documents(docs, id_col="id")
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (1, "one", 10), (1, "one", 10), (2, "two", 20), (3, line, 30), (None, line, 40), (4, None, 50)]


def test_simhash_bits():
    text = "The cat  sat on\tThe mat " * 300
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) & (1 << 64) - 1 == want
    assert simhash.fingerprint(" \n", 4) == 0


def test_odd_distances_lose_no_link(spark):
    rng = random.Random(8)
    values = list({sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randint(0, 6))) for _ in range(250)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for most in (1, 3):
        close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= most]
        prints = spark.createDataFrame([(v,) for v in signed], "print long")
        number = {v: i for i, v in enumerate(signed)}
        links = [(number[r.a], number[r.b]) for r in simhash.near_links(prints, len(values), most).collect()]
        assert (simhash.roots(len(values), np.array(links)) == simhash.roots(len(values), np.array(close))).all()


def test_a_large_family_of_near_fingerprints_is_dealt_again(spark, monkeypatch):
    rng = random.Random(10)
    base = rng.getrandbits(64)
    values = {base}
    while len(values) < 1500:    # one family: all begin alike, and most differ in a few late bits
        p = rng.choice([base, *list(values)[:200]])
        for bit in rng.sample(range(44), rng.randint(1, 6)):
            p ^= 1 << bit
        values.add(p)
    values = np.array(sorted(values), np.uint64)
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    signed = values.view(np.int64).tolist()
    number = {v: i for i, v in enumerate(signed)}
    monkeypatch.setattr(simhash, "MOST_BUCKET_ROWS", 200)
    sizes, meet = [], simhash.meet
    monkeypatch.setattr(simhash, "meet", lambda dealt, depth, most: sizes.append(
        (depth, dealt.groupBy("bucket").count().agg(F.max("count")).first()[0])) or meet(dealt, depth, most))
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), len(values), 4)
    links = np.array([(number[r.a], number[r.b]) for r in found.collect()])
    assert (simhash.roots(len(values), links) == simhash.roots(len(values), close)).all()
    assert len(sizes) > 2 and all(n is None or n <= 200 for depth, n in sizes if depth < simhash.MOST_DEALT_BITS)


@pytest.mark.parametrize("at_once", [4_000_000, 3_000])
def test_balls_meet_for_every_close_pair(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", at_once)
    rng = random.Random(4)
    prints = {rng.getrandbits(20)}
    while len(prints) < 60:
        p = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 7)):
            p ^= 1 << rng.randrange(20)
        prints.add(p)
    values = np.array(sorted(prints), np.uint64)
    found = simhash.roots(60, simhash.linked(values, np.full(60, 2), 20, 4))
    close = [(i, j) for i in range(60) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 4]
    assert (found == simhash.roots(60, np.array(close))).all()


def test_near_duplicates_form_components(spark):
    rng = random.Random(5)
    base = prose(rng, 400)
    texts = [base, base + " end", prose(rng, 100), base.upper(), None, "", prose(rng, 100)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [simhash.fingerprint(t or "", 4) & (1 << 64) - 1 for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                for i in range(len(texts))]
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_search_finds_every_item_above_the_threshold():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    items, weights = [], []
    for n in range(300):
        own = rng.sample(vocabulary, 6)
        items.append((n, str(n), " ".join(own), ""))
        weights += [(str(n), w, 1 / 6) for w in own]
    index = decontamination.Index(items, weights)
    for _ in range(50):
        terms = rng.sample(range(1, 61), 12)
        words = {w.decode() for w, t in index.term.items() if t in terms}
        want = {n for n, _, q, _ in items if len(words & set(q.split())) >= 4}
        assert {i for i, _ in index.search(terms, 0.6)} == want


def test_contaminated_documents(spark):
    rng = random.Random(7)
    items = [prose(rng, rng.randint(12, 50)) for _ in range(20)]
    texts = [prose(rng, 300), prose(rng, 130) + " " + items[3].upper() + ", " + prose(rng, 90), None, "", items[5],
             prose(rng, 50) + " " + items[7][:len(items[7]) // 2]]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    split = decontamination.questions_and_answers(benchmark)
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), split).collect()}
    assert got == {(1, 3), (4, 5)}
    assert decontamination.contaminated(table(spark, []), split).count() == 0
    assert decontamination.contaminated(table(spark, texts), split.limit(0)).count() == 0


def test_one_block_of_items_is_held_at_a_time(spark, monkeypatch):
    rng = random.Random(8)
    items = [prose(rng, 30) for _ in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    split = decontamination.questions_and_answers(benchmark)
    alive, before, build = weakref.WeakSet(), [], decontamination.Index.__init__

    def watched(self, *args):
        gc.collect()
        before.append(len(alive))
        alive.add(self)
        build(self, *args)

    monkeypatch.setattr(decontamination.Index, "__init__", watched)
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    found = decontamination.contaminated(table(spark, items), split)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(6)}
    assert before == [0, 0, 0]


def test_pipeline_drops_what_each_stage_should(spark, scratch):
    rng = random.Random(11)
    # Made up for the test: 40 texts of prose, then 40 of symbols that the labels call bad.
    texts = [prose(rng, 150) for _ in range(40)] + [
        " ".join("".join(rng.choices("#*%|$ 0123", k=6)) for _ in range(150)) for _ in range(40)]
    line, item = prose(rng, 8), prose(rng, 40)
    want = dict(enumerate(texts[:40]))
    for i in (1, 2, 3):
        texts[i] = f"{texts[i]}\n{line}"
    want[3] = texts[3]                       # the largest id keeps the shared line
    texts[34] = texts[4] + " "               # a copy of a text with a smaller id
    texts[5] = f"{texts[5]} {item} {texts[5]}"
    del want[34], want[5]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 40 < 30], "doc_id long, quality long"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage-{n}")
        docs = spark.read.parquet(f"{scratch}/stage-{n}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = set(range(40))
    assert left == [good, good, good - {34}, good - {34, 5}, good - {34, 5}]
    library = Tokenizer.from_file(tokenizer_file())
    assert {r.doc_id: np.frombuffer(bytes(r.tokens), "<u4").tolist() for r in docs.collect()} == {
        i: library.encode(t, add_special_tokens=False).ids for i, t in want.items()}


def test_pipeline_on_odd_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, f"{data_root}/sf0.001")
        assert out.columns == docs.columns and out.count() == 0
    rows = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert 0 < rows.count() == rows.select("doc_id").distinct().count()
