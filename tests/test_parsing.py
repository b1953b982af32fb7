import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from staffline.functions import csv_fields, normalize_nulls, parse_hire_time, parse_id
from staffline.functions.parsing import validate_year

ID_TEXTS = ["7", "7.0", "7.5", "-7.5", "+3", " 12 ", "007", "7.49", "0.5", "-0.4", "x4711",
            "", " ", "NA", "7.", ".5", "1e3", "12 34", "9223372036854775807",
            "9223372036854775808", "-9223372036854775808", "9223372036854775807.5",
            "99999999999999999999999", "0000000000000000000000000042", "٣", None]


def brute_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def test_parse_id_matches_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in ID_TEXTS], "t string")
    got = {r.t: r.v for r in df.select("t", parse_id("t").alias("v")).collect()}
    for t in ID_TEXTS:
        assert got[t] == brute_id(t), t


TIME_TEXTS = ["2021-03-31T23:59:59Z", "2021-03-31 23:59:59", "2021-03-31",
              "2021-03-31T23:30:00-05:00", "2021-03-31T23:59:59.25Z", "2021-03-31T23:59:59.123456789Z",
              "2021-03-31T23:59:59.1234567890Z", "2021-02-30T00:00:00Z", "2020-02-29", "2021-02-29",
              "0000-00-00", "31/12/2021", "TBD", "not a date", "junk", "", "2021-03-31T24:00:00Z",
              "2021-03-31T23:60:00Z", "2021-03-31T23:59:60Z", "2021-3-31", "2021-03-31  10:00:00",
              "2021-03-31T10:00", "2021-03-31Z", " 2021-03-31", "2021-03-14 02:30:00.9", None]


def brute_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)?",
                     text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1) + " " + (m.group(2) or "00:00:00"), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_hire_time_matches_brute_force_in_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIME_TEXTS], "t string")
        got = {r.t: r.v for r in df.select("t", parse_hire_time("t").alias("v")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for t in TIME_TEXTS:
        assert got[t] == brute_time(t), t


CSV_LINES = ['1,Engineering', '2,"Manager, Senior"', '3,"x ""y"" z"', '4,', '5,""', ',,,,',
             '7', '8,a,b', '1040589,"Halpra, Sorrendun",2021-12-04T22:10:36Z,26,36',
             '9,Jobs\r', '10,"a,b",c\r', '', '"",""', '11,"Tech ""Night Shift"""',
             '12,  spaced  ,x', '13,Ünïcödé,研究開発']


def brute_fields(line):
    line = line[:-1] if line.endswith("\r") else line
    row = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True), [""])
    return [f if f != "" else None for f in row] or [None]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(CSV_LINES)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(CSV_LINES):
        assert got[i] == brute_fields(line), line


def test_normalize_nulls_exact_tokens(spark):
    df = spark.createDataFrame([("NA", "na", " NA", "", None, "x")], "a string, b string, c string, d string, e string, f string")
    assert list(normalize_nulls(df, ["NA"]).first()) == [None, "na", " NA", None, None, "x"]
    assert list(normalize_nulls(df).first()) == ["NA", "na", " NA", None, None, "x"]


@pytest.mark.parametrize("text,ok", [("2021", True), ("0042", True), ("20x1", False), ("-1", False),
                                     ("", False), ("٢٠٢١", False), (" 2021", False)])
def test_validate_year(text, ok):
    if ok:
        assert validate_year(text) == int(text)
    else:
        with pytest.raises(ValueError):
            validate_year(text)


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("7", "2021-01-01", "a,b")], "i string, t string, l string")
    plan = df.select(parse_id("i"), parse_hire_time("t"), csv_fields("l"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_csv_fields_of_a_line_with_many_quotes(spark):
    # Made up for the test: one field with 100,000 doubled quotes.
    line = '1,"' + '""' * 100_000 + ',x",b'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0]
    assert fields == ["1", '"' * 100_000 + ",x", "b"]


def test_parse_id_rounds_past_the_widest_decimal(spark):
    texts = ["9" * 38 + ".5", "9" * 39, "-" + "9" * 38 + ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(parse_id("t").alias("v")).collect()] == [None, None, None]
