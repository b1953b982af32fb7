"""Distinct counts that can be combined later, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8% whatever the count, in 16 KB at most.
SKETCH_BITS = 14


def quarterly_employees(fact: DataFrame) -> DataFrame:
    """One sketch of the employee ids hired per department id and calendar quarter.

    Sketches are combined map-side, so a hot department sends one row per task.
    """
    hires = fact.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull())
    return hires.groupBy("department_id", F.trunc("datetime", "quarter").alias("quarter_start")).agg(
        F.hll_sketch_agg("id", SKETCH_BITS).alias("employees"))


def distinct_employees(sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimated distinct employees per ``keys`` over any set of stored sketches."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("employees"))
                                       .cast("double").alias("estimated_employees"))


def rolling_employees(sketches: DataFrame, quarters: int = 4) -> DataFrame:
    """Per stored department and quarter, the distinct employees of that quarter and of the
    ``quarters`` calendar quarters that end with it. The hires themselves are not read."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(quarters - 1))).alias("_ahead")
    counted = sketches.select("*", ahead).select(
        "department_id", F.add_months("quarter_start", F.col("_ahead") * 3).alias("quarter_start"),
        "employees", F.when(F.col("_ahead") == 0, F.hll_sketch_estimate("employees")).alias("_own"))
    return counted.groupBy("department_id", "quarter_start").agg(
        F.max("_own").cast("double").alias("quarter_employees"),
        F.hll_sketch_estimate(F.hll_union_agg("employees")).cast("double").alias("year_employees"),
    ).where(F.col("quarter_employees").isNotNull())
