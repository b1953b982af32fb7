"""Record history, month-end headcounts, stored sketches and global positions against brute force."""

import calendar
import datetime as dt
import random

from staffline.operators import ordering, sketches
from staffline.plans import ingestion

LANDED = "file_name string, id string, name string, datetime string, department_id string, job_id string"


def landed_rows(rng, n):
    days = ["2024-01-05", "2024-01-31", "2024-02-10", "2024-05-01"]
    return [(f"hired_employees/{rng.choice(days)}/{rng.randint(1, 2)}.csv", str(rng.choice([*range(12), "x"])),
             rng.choice("ab"), rng.choice(["2021-01-01", "2021-02-01", None, "junk"]),
             rng.choice(["1", "2", "3", "4", None]), rng.choice(["1", None])) for _ in range(n)]


def brute_versions(rows):
    """Versions by walking each id's dates, with a dirty copy left out."""
    records = {}
    for row in rows:
        path, id_, name, time, dep, job = row
        if id_ == "x" or time == "junk":
            continue
        key = (int(id_), dt.date.fromisoformat(path.split("/")[1]))
        order = tuple((v is not None, v or "") for v in (path, name, time, dep, job))
        if key not in records or order > records[key][0]:
            records[key] = (order, name, (time, dep and int(dep), job and int(job)))
    out = []
    for id_ in {k[0] for k in records}:
        last = first_name = None
        for date in sorted(d for i, d in records if i == id_):
            _, name, values = records[id_, date]
            first_name = first_name or name
            if last and out[-1][2] == values:
                continue
            if last:
                out[-1][4] = date
            out.append([id_, first_name, values, date, None])
            last = True
    return out


def test_sketches_of_quarters_combine(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(4000), dt.datetime(rng.choice([2020, 2021]), rng.randint(1, 12), 5), 1)
            for _ in range(20_000)] + [(None, dt.datetime(2020, 1, 1), 2), (5, None, 2)]
    fact = spark.createDataFrame(rows, "id long, datetime timestamp_ntz, department_id long")
    stored = sketches.quarterly_employees(fact)
    quarter = lambda t: t.year * 4 + (t.month - 1) // 3
    got = sketches.rolling_employees(stored).collect()
    assert len(got) == 9
    for r in got:
        q = quarter(r.quarter_start)
        own = [(i, quarter(t)) for i, t, d in rows if d == r.department_id and t and i is not None]
        exact = len({i for i, at in own if at == q}), len({i for i, at in own if q - 4 < at <= q})
        assert abs(r.quarter_employees - exact[0]) <= .05 * exact[0]
        assert abs(r.year_employees - exact[1]) <= .05 * exact[1]
    whole = sketches.distinct_employees(stored, "department_id").where("department_id = 1").first()
    assert abs(whole.estimated_employees - len({r[0] for r in rows if r[2] == 1})) < 200


def test_text_keys_are_ranked(spark):
    rng = random.Random(5)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(500)}"]) for _ in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    ranks = {k: n for n, k in enumerate(sorted({k for k in keys if k}), 1)}
    assert {r.key: r.rank for r in ordering.dense_rank_keys(df, "key").collect()} == ranks
    ranked = ordering.sort_with_rank(df, "key").collect()
    assert [r.key for r in ranked] == sorted(keys, key=lambda k: (k is None, k))
    assert all(r.rank == ranks.get(r.key) for r in ranked)


def test_many_lowest_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 10)
    rng = random.Random(6)
    rows = [(rng.choice([1, rng.randrange(1000), None]), n) for n in range(3000)]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    df = spark.createDataFrame(rows, "a long, b long")
    for n in (5, 100, 1200, 2500, 3000, 4000):
        assert sorted(map(tuple, ordering.lowest(df, ["a", "b"], n).collect()), key=str) == sorted(want[:n], key=str)


def test_forecast_follows_the_batches(spark):
    rng = random.Random(8)
    rows = [(f"f{rng.randrange(6)}", rng.randrange(400), f"n{k}", None, None, None) for k in range(500)]
    pending = spark.createDataFrame(rows, LANDED.replace("id string", "id long", 1))
    start = dt.datetime(2025, 1, 1)
    got = {r.file_name: r[1:] for r in ingestion.forecast(pending, 40, start).collect()}
    batches = {}
    for place, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0], r[2]))):
        batches.setdefault(row[0], []).append(place // 40 + 1)
    assert got == {f: (len(b), b[0], b[-1], start + (b[-1] - 1) * dt.timedelta(minutes=2))
                   for f, b in batches.items()}
