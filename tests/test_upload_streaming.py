import os

import pytest
from pyspark.sql import functions as F
from staffline.plans.bulk_load import load_landing_folder, read_typed_csv
from staffline.schemas import  UPLOAD_LINES
from staffline.sources.files import list_files, read_lines, relative_to
from staffline.sources.store import StateStore
from staffline.streaming import LandingStream
from tests.helpers import rows_of


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Made-up upload files: a good one, one with a short line, one with a bad id, dimension files
# with quoted fields, and names that must not be routed.
UPLOADS = {
    "u1/hired_employees.csv": '1,"Doe, Ann",2021-03-31T23:59:59Z,1,2\n2,Bo,junk,1,\n3,,2021-07-01,,2\r\n',
    "u2/hired_employees.csv": "4,Cy,2021-01-01,1,2\n5,Di,2021-01-01,1\n",
    "u3/hired_employees.csv": "6,Ed,2021-01-01,NA,2\n",
    "u4/jobs.csv": '1,"Manager, Senior"\n2,"Tech ""Night"""\n',
    "u5 x/departments.csv": "1,Engineering\n2, Sales \n",
    "u6/Jobs.csv": "1,a\n",
    "u7/hired_employees (1).csv": "7,Fa,2021-01-01,1,2\n",
}


def lines_df(spark):
    rows = []
    for f, text in UPLOADS.items():
        for n, line in enumerate(text.split("\n")[:-1], start=1):
            rows.append((f, n, line))
    return spark.createDataFrame(rows, UPLOAD_LINES)


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    body = "".join(f"{i},name {i}\n" for i in range(1, 20001))
    write(scratch, "big/a b+c.csv", body)
    write(scratch, "small/jobs.csv", "1,x\r\n2,y\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 2
        rows = rows_of(got)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted(r[1:] for r in rows if r[0] == "big/a b+c.csv")
    assert big == [(i, f"{i},name {i}") for i in range(1, 20001)]
    assert sorted(r[1:] for r in rows if r[0] == "small/jobs.csv") == [(1, "1,x"), (2, "2,y")]
    listed = dict(rows_of(list_files(spark, scratch)))
    assert listed["big/a b+c.csv"] == len(body.encode())


def test_bulk_csv_round_trip_keeps_text(spark, scratch):
    write(scratch, "jobs.csv", '1,"Manager, Senior"\n2,"x ""y"" z"\n3,\n4, padded \n')
    got = sorted(rows_of(read_typed_csv(spark, scratch + "/jobs.csv", "jobs")), key=str)
    assert got == [(1, "Manager, Senior"), (2, 'x "y" z'), (3, None), (4, " padded ")]


LANDING = {
    "hired_employees/2024-01-01/a.csv": "1,Ann,2021-03-31T23:30:00-05:00,1,2\n2,Bo,TBD,NA,2\nx9,Cy,2021-01-01,1,2\n",
    "hired_employees/2024-01-02/a.csv": "2,Bob,2021-05-01,1,2\n3,Di,2021-06-01,,\n1,Ann,2021-03-31T23:30:00-05:00,1,2\n",
}


def test_landing_bulk_load_sets_rejects_aside(spark, scratch):
    for f, text in LANDING.items():
        write(scratch + "/land", f, text)
    store = StateStore(spark, scratch + "/state")
    tx = store.begin("bulk_load")
    load_landing_folder(spark, scratch + "/land", tx)
    tx.commit()
    assert sorted(r[0] for r in rows_of(store.read("hired_employees"))) == [1, 1, 2, 3]
    rejected = sorted((r[0], r[1], r[6]) for r in rows_of(store.read("rejected_rows")))
    assert rejected == [("hired_employees/2024-01-01/a.csv", "2", "invalid_key"),
                        ("hired_employees/2024-01-01/a.csv", "x9", "invalid_id")]


def test_landing_stream_first_load_wins_across_restart(spark, scratch):
    land = scratch + "/land"
    first, second = list(LANDING.items())
    write(land, *first)
    store = StateStore(spark, scratch + "/state")
    LandingStream(spark, land, store, scratch + "/ckpt").run_until_idle()
    write(land, *second)
    LandingStream(spark, land, store, scratch + "/ckpt").run_until_idle()
    LandingStream(spark, land, store, scratch + "/ckpt").run_until_idle()
    target = sorted(rows_of(store.read("hired_employees")), key=str)
    assert [(r[0], r[1]) for r in target] == [(1, "Ann"), (2, "Bo"), (3, "Di")]
    assert str(target[0][2]) == "2021-03-31 23:30:00"
    ledger = {r[0]: r[1:] for r in rows_of(store.read("stream_file_progress"))}
    assert ledger == {"hired_employees/2024-01-01/a.csv": (3, 1, 2, 0),
                      "hired_employees/2024-01-02/a.csv": (3, 0, 1, 2)}


def test_landing_stream_in_several_batches_equals_one_batch(spark, scratch):
    land = scratch + "/land"
    for n, (f, text) in enumerate(LANDING.items()):
        write(land, f, text)
        os.utime(f"{land}/{f}", (1_700_000_000 + n, 1_700_000_000 + n))    # arrival in name order
    one, many = StateStore(spark, scratch + "/one"), StateStore(spark, scratch + "/many")
    LandingStream(spark, land, one, scratch + "/c1").run_until_idle()
    LandingStream(spark, land, many, scratch + "/c2", max_files_per_trigger=1).run_until_idle()
    assert (len(one.log()), len(many.log(refresh=True))) == (1, 2)
    for table in ("hired_employees", "stream_file_progress", "rejected_rows"):
        assert sorted(rows_of(one.read(table)), key=str) == sorted(rows_of(many.read(table)), key=str)


def test_a_relative_folder_is_refused(spark):
    with pytest.raises(ValueError, match="absolute path"):
        relative_to(F.col("path"), "./landing")
