"""Writers, streams and resets that share one state store."""

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from staffline.operators.ordering import sort_with_rank
from staffline.plans.ingestion import Ingestion
from staffline.sources import exclusive
from staffline.sources.store import CommitConflict, StateStore
from staffline.streaming import LandingStream

T0 = dt.datetime(2025, 1, 1)
DAY = "2024-01-01"


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def folders(scratch):
    write(f"{scratch}/landing/hired_employees/{DAY}/a.csv", "1,Ada,2021-01-01,1,1", "2,Ben,2021-02-01,1,1")
    write(f"{scratch}/uploads/{DAY}/u1/hired_employees.csv", "7,Gus,2021-03-01,1,1")
    write(f"{scratch}/uploads/{DAY}/u2/jobs.csv", "1,Analyst")
    return scratch


def ids(store, table="hired_employees"):
    return sorted(r[0] for r in store.read(table).select("id").collect())


def test_second_writer_of_a_tick_fails_and_can_retry(spark, scratch):
    store, other = StateStore(spark, scratch), StateStore(spark, scratch)
    first, second = store.begin("upload"), other.begin("upload")
    row = lambda i: spark.createDataFrame([(i, "Analyst")], store.schemas["jobs"])
    first.write("jobs", row(1))
    second.write("jobs", row(2))
    second.commit()
    with pytest.raises(CommitConflict):
        first.commit()
    again = store.begin("upload")
    again.write("jobs", row(1))
    again.commit()
    assert ids(store, "jobs") == [1, 2]


def test_ticks_committed_together_each_have_a_log_row(spark, scratch):
    store, late = StateStore(spark, scratch), StateStore(spark, scratch).begin("tick", T0)
    counts = [(3, 2), (0, 0), (1, 1)]
    store.begin("tick", T0).commit_ticks(dt.timedelta(minutes=2), [{"staged": s, "inserted": i} for s, i in counts])
    assert [f for f in os.listdir(f"{scratch}/commit_log") if f.endswith(".json")] == ["000000000001.json"]
    with pytest.raises(CommitConflict):
        late.commit()
    for reader in (store, late.store, StateStore(spark, scratch)):
        assert sorted(map(tuple, Ingestion(reader, lambda: None).ticks_log().collect())) == [
            (T0 + n * dt.timedelta(minutes=2), *c) for n, c in enumerate(counts)]
        assert reader.begin("tick", T0).tick == 4


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(5000).selectExpr("(id * 7919) % 1000 * 3 AS id")
        ranked = sort_with_rank(rows, "id").collect()
        assert [r["id"] for r in ranked] == sorted(r["id"] for r in ranked)
        assert all(r["rank"] == r["id"] // 3 + 1 for r in ranked)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_simultaneous_commits_of_one_tick(spark, scratch):
    """Exactly one of many writers wins, the others are told so, and the winner's rows stay."""
    row = lambda i: spark.createDataFrame([(i, "Analyst")], "id long, job string")

    def write(i):
        tx = StateStore(spark, f"{scratch}/one").begin("upload")
        tx.write("jobs", row(i))
        barrier.wait(60)
        try:
            tx.commit()
            return i
        except CommitConflict:
            return None

    for n in range(3):
        barrier = threading.Barrier(6)
        with ThreadPoolExecutor(6) as pool:
            won = [i for i in pool.map(write, range(n * 6, n * 6 + 6)) if i is not None]
        assert len(won) == 1 and won[0] in ids(StateStore(spark, f"{scratch}/one"), "jobs")
        assert len(ids(StateStore(spark, f"{scratch}/one"), "jobs")) == n + 1


def test_a_stream_retries_after_a_conflict(spark, folders, monkeypatch):
    store, other = StateStore(spark, f"{folders}/state"), StateStore(spark, f"{folders}/state")
    stream = LandingStream(spark, f"{folders}/landing", store, f"{folders}/c1")
    load, calls = stream._load, []

    def interrupted(batch, epoch):
        calls.append(epoch)
        if len(calls) == 1:          # another writer takes the tick while this batch is loaded
            begin = store.begin

            def late(*args, **kwargs):
                tx = begin(*args, **kwargs)
                other.reset(["jobs"])
                return tx
            monkeypatch.setattr(store, "begin", late)
        else:
            monkeypatch.undo()
        load(batch, epoch)
    stream._load = interrupted
    stream.run_until_idle()
    assert len(calls) == 2 and ids(store) == [1, 2]


def test_files_without_hard_links_are_renamed_once(spark, scratch):
    assert exclusive._rename_once(spark, f"file://{scratch}/_a", f"file://{scratch}/x", "one")
    assert not exclusive._rename_once(spark, f"file://{scratch}/_b", f"file://{scratch}/x", "two")
    assert exclusive.read_text(spark, f"{scratch}/x") == "one"
    assert exclusive.read_text(spark, f"{scratch}/y") is None
