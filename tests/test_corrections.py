"""Reports kept current under corrections against reports made afresh after every landing date."""

import os
import random

import pytest
from pyspark.sql import functions as F

from staffline.operators import reports
from staffline.operators.landing import latest_copies
from staffline.operators.merge import insert_missing
from staffline.plans.ingestion import apply_corrections
from staffline.schemas import DEPARTMENTS, EMPLOYEE_COLUMNS, HIRED_EMPLOYEES, JOBS, LANDED_ROWS
from staffline.sources.store import StateStore
from staffline.streaming.corrections import CorrectionStream
from tests.helpers import rows_of

DAYS = ["2024-01-01", "2024-01-02", "2024-01-05"]


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_changes_add_up_to_each_report(spark, scratch, files_at_once):
    rng = random.Random(2)
    landed = [(f"hired_employees/{day}/{k}.csv", str(rng.choice([*range(14), "x"])), "n",
               rng.choice(["2021-02-01", "2021-08-01", "2020-01-01", None, "junk"]), rng.choice(["1", "2", "3", None]),
               rng.choice(["1", "2"])) for day in DAYS for k in range(2) for _ in range(12)]
    for path in sorted({r[0] for r in landed}):
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "w") as out:
            out.writelines(",".join(v or "" for v in r[1:]) + "\n" for r in landed if r[0] == path)
        os.utime(f"{scratch}/in/{path}", (1e9 + len(os.listdir(os.path.dirname(f"{scratch}/in/{path}")))
                                          + 100 * DAYS.index(path.split("/")[1]),) * 2)
    given = [(str(i), "g", rng.choice(["2021-03-03", "2022-01-01"]), "1", "1") for i in (0, 1, 1, 2, 3)]
    text = ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    fact = spark.createDataFrame(given, text).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in HIRED_EMPLOYEES.fields])
    deps = spark.createDataFrame([(1, "Ops"), (2, "Ops"), (2, "Law"), (3, None)], DEPARTMENTS)
    jobs = spark.createDataFrame([(1, "Clerk"), (2, "Cook")], JOBS)
    stream = CorrectionStream(spark, f"{scratch}/in", StateStore(spark, f"{scratch}/state"), f"{scratch}/c",
                              fact, deps, jobs, 2021, files_at_once)
    stream.run_until_idle()
    changes = stream.changes().collect()
    rows = spark.createDataFrame(landed, LANDED_ROWS)
    for day in DAYS:
        so_far = rows.where(F.split("file_name", "/")[1] <= day)
        table = apply_corrections(fact, so_far).unionByName(insert_missing(fact, latest_copies(so_far), "id"))
        want = {r[:2]: r[2:] for r in rows_of(reports.hires_by_quarter(table, deps, jobs, 2021))}
        got = {r[:2]: list(r[2:]) for r in rows_of(reports.hires_by_quarter(fact, deps, jobs, 2021))}
        for r in changes:
            if str(r.landing_date) <= day:
                old = got.setdefault((r.department_name, r.job_name), [0] * 4)
                got[r.department_name, r.job_name] = [a + b for a, b in zip(old, r[3:])]
        assert {k: tuple(v) for k, v in got.items() if any(v)} == want
        if files_at_once is None:
            kept = stream.store.read("quarters_by_date").where(F.col("landing_date") == day).drop("landing_date")
            assert {r[:2]: r[2:] for r in rows_of(kept.select("department_name", "job_name", "q1", "q2", "q3", "q4"))} == want
            above = stream.store.read("above_mean_by_date").where(F.col("landing_date") == day)
            assert sorted(rows_of(above.drop("landing_date")), key=str) == sorted(
                rows_of(reports.departments_above_mean(table, deps, 2021)), key=str)
