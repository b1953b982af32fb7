import datetime as dt
import os
import random
import time

import pytest

from staffline.plans.ingestion import STEPS, Ingestion
from staffline.schemas import LANDED_ROWS, TABLE_SCHEMAS
from staffline.sources.store import StateStore
from tests.helpers import rows_of

T0 = dt.datetime(2025, 1, 1)


def landed_frame(spark, files):
    rows = [(f, str(i), f"name {i}", "2021-05-01T10:00:00Z", "1", "2")
            for f, ids in files.items() for i in ids]
    return spark.createDataFrame(rows, LANDED_ROWS)


class Landing:
    """A landing folder whose contents the test changes between ticks."""

    def __init__(self, spark, files):
        self.spark, self.files = spark, files

    def __call__(self):
        return landed_frame(self.spark, self.files)


def progress_of(run):
    return {r[0]: (r[1], r[2]) for r in rows_of(run.progress())}


def staged_ids(run, tick):
    return sorted(r[0] for r in rows_of(run.store.written("staged_rows", tick)))


def finished(run):
    return sorted(r[0] for r in rows_of(run.processed()))


def test_incremental_trace(spark, scratch):
    landing = Landing(spark, {"a.csv": [1, 2, 10, 11], "b.csv": [3, 4]})
    run = Ingestion(StateStore(spark, scratch), landing, batch_size=3)
    step = dt.timedelta(minutes=2)

    run.tick(T0)
    assert staged_ids(run, 1) == [1, 2, 3]
    assert progress_of(run) == {"a.csv": (2, 4), "b.csv": (1, 2)}
    assert finished(run) == []

    run.tick(T0 + step)
    assert staged_ids(run, 2) == [4, 10, 11]
    assert progress_of(run) == {"a.csv": (4, 4), "b.csv": (2, 2)}
    assert finished(run) == ["a.csv", "b.csv"]

    run.tick(T0 + 2 * step)
    assert staged_ids(run, 3) == []

    landing.files["c.csv"] = [2, 20]
    run.tick(T0 + 3 * step)
    assert staged_ids(run, 4) == [20]
    assert progress_of(run)["c.csv"] == (1, 2)
    names = {r[0]: r[1] for r in rows_of(run.target())}
    assert names[2] == "name 2" and len(names) == 7

    landing.files["a.csv"] = [1, 2, 10, 11, 12]
    run.tick(T0 + 4 * step)
    assert staged_ids(run, 5) == []
    assert progress_of(run)["a.csv"] == (4, 5)
    assert run.has_pending()

    run.tick(T0 + 5 * step)
    assert staged_ids(run, 6) == [12]
    assert progress_of(run)["a.csv"] == (5, 5)
    assert finished(run) == ["a.csv", "b.csv"]
    assert not run.has_pending()


def _state(run):
    return {t: sorted(rows_of(run.store.read(t)), key=str)
            for t in ("hired_employees", "staged_rows", "file_totals", "file_progress",
                      "processed_files")}


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", STEPS)
def test_retry_after_each_write_equals_one_clean_tick(spark, scratch, step):
    files = {"a.csv": [1, 2, 10, 11], "b.csv": [3, 4, 4]}
    clean = Ingestion(StateStore(spark, scratch + "/clean"), Landing(spark, files), batch_size=3)
    clean.tick(T0)
    run = Ingestion(StateStore(spark, scratch + "/retry"), Landing(spark, files), batch_size=3)

    def stop(name):
        if name == step:
            raise Stop(name)

    with pytest.raises(Stop):
        run.tick(T0, after_write=stop)
    run.tick(T0)
    assert _state(run) == _state(clean)


def test_drain_and_resume_are_idempotent(spark, scratch):
    files = {"a.csv": [5, 1, 2, 9], "b.csv": [3, 7, 8]}
    run = Ingestion(StateStore(spark, scratch + "/small"), Landing(spark, files), batch_size=2)
    ticks = run.drain(T0)
    assert ticks >= 4
    small = sorted(rows_of(run.target()))
    big = Ingestion(StateStore(spark, scratch + "/big"), Landing(spark, files), batch_size=None)
    big.drain(T0)
    assert sorted(rows_of(big.target())) == small
    before = _state(run)
    run.resume(T0 + dt.timedelta(hours=1))
    after = _state(run)
    assert after["hired_employees"] == before["hired_employees"]
    assert after["staged_rows"] == before["staged_rows"]
    assert not run.has_pending()


def test_reset_empties_state_and_keeps_schemas(spark, scratch):
    files = {"a.csv": [1, 2]}
    run = Ingestion(StateStore(spark, scratch), Landing(spark, files))
    run.tick(T0)
    schemas = {t: run.store.read(t).schema for t in ("hired_employees", "staged_rows")}
    run.reset()
    for t in ("hired_employees", "staged_rows", "file_totals", "file_progress", "processed_files"):
        assert run.store.read(t).count() == 0
    assert {t: run.store.read(t).schema for t in schemas} == schemas
    run.tick(T0 + dt.timedelta(minutes=2))
    assert sorted(r[0] for r in rows_of(run.target())) == [1, 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_a_drain_leaves_the_state_of_single_ticks(spark, scratch, seed):
    """Repeated ids, finished files with rows left over, grown files and open ledger entries, all made up."""
    rng = random.Random(seed)
    files = [f"f{i}.csv" for i in range(6)]
    landed = [(rng.choice(files), str(rng.randint(1, 60)), rng.choice(["a", "b", None]), "2021-05-01", "1", "2")
              for _ in range(110)]
    staged = [(1000 + i, "x", None, 1, 1, f, T0 - dt.timedelta(days=1)) for i in range(9) for f in files[:2]]
    ledger = [("f2.csv", 5, 5, T0), ("f3.csv", 0, 9, T0), ("gone.csv", 1, 3, T0), ("f0.csv", 3, 3, T0)]
    base = {t: spark.createDataFrame(rows, TABLE_SCHEMAS[t]).repartition(2).localCheckpoint()
            for t, rows in (("staged_rows", staged), ("file_progress", ledger))}
    frame = spark.createDataFrame(landed, LANDED_ROWS).localCheckpoint()
    single, drained = [Ingestion(StateStore(spark, f"{scratch}/{name}", base=base), lambda: frame, batch_size=7)
                       for name in ("single", "drained")]
    step, ticks = dt.timedelta(minutes=2), 0
    while ticks == 0 or single.has_pending():
        single.tick(T0 + ticks * step)
        ticks += 1
    assert drained.drain(T0, step) == ticks > 3
    assert _state(drained) == _state(single)
    assert sorted(rows_of(drained.ticks_log())) == sorted(rows_of(single.ticks_log()))
    for tick in range(1, ticks + 1):
        for table in ("staged_rows", "hired_employees", "file_progress", "processed_files"):
            assert (sorted(rows_of(drained.store.written(table, tick)), key=str)
                    == sorted(rows_of(single.store.written(table, tick)), key=str)), (table, tick)


def test_more_ticks_need_no_more_jobs(spark, scratch):
    def jobs(ids):
        frame = landed_frame(spark, {"a.csv": range(ids)}).localCheckpoint()
        run = Ingestion(StateStore(spark, f"{scratch}/{ids}"), lambda: frame, batch_size=5)
        spark.sparkContext.setJobGroup(f"{scratch}/{ids}", "drain")
        assert run.drain(T0) == ids // 5
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/{ids}"))

    assert jobs(200) < 1.5 * jobs(20)


def test_a_drain_that_staged_everything_does_not_look_for_pending_rows_again(spark, scratch, monkeypatch):
    frame = landed_frame(spark, {"a.csv": [*range(20), 7, 7], "b.csv": [3, 30]}).localCheckpoint()
    run = Ingestion(StateStore(spark, scratch), lambda: frame, batch_size=5)
    looked = []
    monkeypatch.setattr(run, "has_pending", lambda: looked.append(1))
    run.drain(T0)
    assert not looked
    monkeypatch.undo()
    assert not run.has_pending()
    assert sorted(r[0] for r in rows_of(run.target())) == [*range(20), 30]


def test_a_drain_takes_rows_that_land_while_it_runs(spark, scratch):
    """An id that was no number is put right, which leaves the file's number of rows as it was."""
    before, after = [landed_frame(spark, {"a.csv": range(20), "b.csv": [30, last]}).localCheckpoint()
                     for last in ("thirty-one", 31)]
    run = Ingestion(StateStore(spark, scratch), lambda: after if run.store.last_tick() > 1 else before,
                    batch_size=5)
    run.drain(T0)
    assert sorted(r[0] for r in rows_of(run.target())) == [*range(20), 30, 31]


def test_more_ticks_need_no_more_records(spark, scratch):
    def records(ids):
        frame = landed_frame(spark, {"a.csv": range(ids)}).localCheckpoint()
        run = Ingestion(StateStore(spark, f"{scratch}/{ids}"), lambda: frame, batch_size=5)
        assert run.drain(T0) == ids // 5 == run.ticks_log().count()
        again = StateStore(spark, f"{scratch}/{ids}")
        assert [c.tick for c in again.log(refresh=True)] == list(range(1, ids // 5 + 1))
        assert again.begin("tick", T0).tick == ids // 5 + 1
        return len([f for f in os.listdir(f"{scratch}/{ids}/commit_log") if f.endswith(".json")])

    assert records(100) == records(20)


def test_a_long_drain_logs_every_tick(spark, scratch):
    frame = landed_frame(spark, {"a.csv": range(150), "b.csv": range(140, 201)}).localCheckpoint()
    run = Ingestion(StateStore(spark, scratch), lambda: frame, batch_size=2)
    began = time.monotonic()
    run.drain(T0)
    # Ids 140 to 149 are in both files, so each fills a tick alone.
    expected = [(T0 + dt.timedelta(minutes=2 * n), 2, 1 if 70 <= n < 80 else 2) for n in range(105)]
    expected.append((T0 + dt.timedelta(minutes=210), 1, 1))
    assert sorted(rows_of(run.ticks_log())) == expected
    assert time.monotonic() - began < 105       # a second a tick is more than all of them need
