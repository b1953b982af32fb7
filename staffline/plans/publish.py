"""Publish the fact table in parts, one per hire year, for reports that read a year alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators import reports
from staffline.schemas import EMPLOYEE_COLUMNS
from staffline.sources.store import StateStore

TABLE = "employees_by_year"


def publish_by_year(fact: DataFrame, store: StateStore) -> DataFrame:
    """Replace the published parts by those of ``fact``; return one row per part.

    Rows without a hire time form a part of their own. Readers see either all old parts or all new ones.
    """
    tx = store.begin("publish")
    tx.clear(TABLE)
    parts = tx.write(TABLE, fact.withColumn("hire_year", F.year("datetime")), partition_by="hire_year")
    tx.commit()
    return parts.groupBy("hire_year").agg(
        F.count("*").alias("row_count"), F.min("datetime").alias("first_hire"),
        F.max("datetime").alias("last_hire"))


def hires_of_year(store: StateStore, year: int) -> DataFrame:
    """The rows of one published part; no other part is opened."""
    return store.read(TABLE).where(F.col("hire_year") == year).select(*EMPLOYEE_COLUMNS)


def yearly_reports(store: StateStore, departments: DataFrame, jobs: DataFrame, year: int) -> DataFrame:
    """Both yearly reports from that year's part alone."""
    return reports.yearly_reports(hires_of_year(store, year), departments, jobs, str(year))
