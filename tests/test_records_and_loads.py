"""Records over several lines, bulk loads that refuse malformed files, and failed uploads explained."""

import csv
import io
import os
import random

import pytest

from staffline.plans import bulk_load
from staffline.sources.store import StateStore


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


@pytest.fixture()
def small_splits(spark):
    """Cut files into splits of a few dozen bytes, so that records cross them."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "40")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_malformed_bulk_loads_change_nothing(spark, scratch):
    path = write(scratch, "departments.csv", '1\n2,Ops,extra\nx,Bad\n3,"Sales\nNorth"\n,NULL id\n')
    store = StateStore(spark, f"{scratch}/state")
    with pytest.raises(Exception, match="malformed record for departments"):
        tx = store.begin("bulk_load")
        bulk_load.bulk_load(spark, path, "departments", tx)
        tx.commit()
    assert store.read("departments").count() == 0 and not store.log(refresh=True)
    tx = store.begin("bulk_load")
    bulk_load.bulk_load(spark, path, "departments", tx, set_aside=True)
    tx.commit()
    assert {tuple(r) for r in store.read("departments").collect()} == {(3, "Sales\nNorth"), (None, "NULL id")}
    assert {(r.line_no, r.line, r.reason) for r in store.read("rejected_records").collect()} == {
        (1, "1", "field_count"), (2, "2,Ops,extra", "field_count"), (3, "x,Bad", "bad_number")}
