import datetime as dt
import random

import pytest

from staffline.operators.dedup import keep_first
from staffline.operators.merge import anti_join_keys, upsert
from staffline.operators.ordering import dense_rank_keys, sort_with_rank
from staffline.plans.ingestion import apply_corrections
from staffline.schemas import HIRED_EMPLOYEES, LANDED_ROWS
from tests.helpers import rows_of


def d(s):
    return dt.datetime.fromisoformat(s)


def test_upsert_keeps_name_and_lets_null_overwrite(spark):
    target = spark.createDataFrame([(1, "Ada", d("2021-01-01"), 1, 1), (2, "Ben", d("2021-02-01"), 1, 1),
                                    (2, "Ben", d("2021-02-01"), 1, 1), (None, "Nul", None, 3, 3)],
                                   HIRED_EMPLOYEES)
    source = spark.createDataFrame([(2, "Benjamin", d("2021-03-01"), 2, None), (3, "Cy", d("2021-04-01"), 3, 2)],
                                   HIRED_EMPLOYEES)
    cols = ["datetime", "department_id", "job_id"]
    merged = upsert(target, source, "id", cols)
    assert sorted(rows_of(merged), key=str) == sorted([
        (1, "Ada", d("2021-01-01"), 1, 1), (2, "Ben", d("2021-03-01"), 2, None),
        (2, "Ben", d("2021-03-01"), 2, None), (None, "Nul", None, 3, 3), (3, "Cy", d("2021-04-01"), 3, 2)],
        key=str)
    again = upsert(merged, source, "id", cols)
    assert sorted(rows_of(again), key=str) == sorted(rows_of(merged), key=str)


def test_keep_first_by_key_and_by_pair(spark):
    rows = [(7, "Gus", d("2024-01-01 10:00:00")), (7, "Gus", d("2024-01-01 10:02:00")),
            (7, "Gustav", d("2024-01-01 10:02:00")), (None, "X", None), (None, "X", d("2024-01-01 09:00:00"))]
    df = spark.createDataFrame(rows, "id long, name string, loaded_at timestamp_ntz")
    assert sorted(rows_of(keep_first(df, ["id", "name"], ["loaded_at"])), key=str) == sorted([
        (7, "Gus", d("2024-01-01 10:00:00")), (7, "Gustav", d("2024-01-01 10:02:00")),
        (None, "X", d("2024-01-01 09:00:00"))], key=str)
    assert rows_of(keep_first(df.where("id is not null"), ["id"], ["loaded_at"])) == [
        (7, "Gus", d("2024-01-01 10:00:00"))]


def test_keep_first_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.4 else rng.randint(2, 50), rng.choice(["a", "b", None, "B"]),
             rng.choice([None, 1, 2, 3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, s string, v long")
    got = dict((r[0], r[1:]) for r in rows_of(keep_first(df, ["k"], ["s", "v"])))
    best = {}
    for k, s, v in rows:
        key = (s is None, s or "", v is None, v or 0)
        if k not in best or key < best[k][0]:
            best[k] = (key, (s, v))
    assert got == {k: v for k, (_, v) in best.items()}


def test_anti_join_keeps_null_keys(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    known = spark.createDataFrame([(2,), (None,)], "id long")
    assert sorted(rows_of(anti_join_keys(rows, known, "id")), key=str) == [(1,), (None,)]


def test_dense_rank_and_sort_with_hot_key(spark):
    rng = random.Random(3)
    ids = [5 if rng.random() < 0.35 else rng.choice([None, *range(100)]) for _ in range(2000)]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id long, n long")
    ranks = dict(rows_of(dense_rank_keys(df, "id", "rank", partitions=7)))
    distinct = sorted({i for i in ids if i is not None})
    assert ranks == {v: r + 1 for r, v in enumerate(distinct)}
    out = rows_of(sort_with_rank(df, "id"))
    keys = [r[0] for r in out]
    assert keys == sorted(keys, key=lambda x: (x is None, x or 0))
    assert all((r[2] is None) == (r[0] is None) and (r[0] is None or r[2] == ranks[r[0]]) for r in out)
    assert len(out) == len(ids)


def test_upsert_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string")
    with pytest.raises(Exception, match="repeated source key id = 1"):
        upsert(target, source, "id", ["v"]).collect()


def test_corrections_take_the_latest_readable_copy_and_keep_what_it_leaves_empty(spark):
    target = spark.createDataFrame([(1, "Ann", d("2020-01-01 00:00:00"), 1, 1), (2, "Bo", None, 2, 2)], HIRED_EMPLOYEES)
    landed = spark.createDataFrame([
        ("h/2024-01-01/a.csv", "1", "Ann", "2021-01-01", "5", "5"),
        ("h/2024-01-02/a.csv", "1", "Anna", "2022-02-02", "3", None),
        ("h/2024-01-03/a.csv", "1", "Ann", "junk", "4", "4"),
        ("h/2024-01-03/a.csv", "9", "New", "2021-01-01", "1", "1")], LANDED_ROWS)
    assert sorted(rows_of(apply_corrections(target, landed))) == [
        (1, "Ann", d("2022-02-02 00:00:00"), 3, 1), (2, "Bo", None, 2, 2)]
