import datetime as dt

from pyspark.sql import functions as F

from menucast.functions.columns import (
    clean_label,
    is_uuid_text,
    iso_weekday,
    number_or_null,
    quantity_units,
    utc_date,
    week_start,
)
from menucast.operators.features import add_calendar


def test_quantity_units_cases(spark):
    texts = ["3.7", "-3.7", "x", None, "NaN", " 2", "1e3", "1,5", "", "n/a", "two", "0", "1e400", "+4", ".5", "2."]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(quantity_units("q")).collect()]
    assert got == [3, -3, 0, 0, 0, 2, 1000, 0, 0, 0, 0, 0, 0, 4, 0, 2]
    valid = [r[0] for r in df.select(number_or_null("q").isNotNull()).collect()]
    assert valid == [True, True, False, False, False, True, True, False, False, False, False, True, False,
                     True, True, True]


def test_week_start_and_calendar(spark):
    rows = [(dt.date(2021, 1, 3),), (dt.date(2024, 2, 1),), (dt.date(2024, 12, 30),)]
    df = spark.createDataFrame(rows, "d date").select(week_start("d").alias("week_start"))
    out = add_calendar(df, dt.date(2020, 12, 28)).collect()
    got = [(r.week_start, r.weekofyear, r.month, r.year) for r in out]
    assert got == [
        (dt.date(2020, 12, 28), 53, 12, 2020),
        (dt.date(2024, 1, 29), 5, 1, 2024),
        (dt.date(2024, 12, 30), 1, 12, 2024),
    ]
    # week 53 encodes like week 1
    r53 = out[0]
    r1 = out[2]
    assert abs(r53.week_sin - r1.week_sin) < 1e-12 and abs(r53.week_cos - r1.week_cos) < 1e-12


def test_iso_weekday_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), " Sunny "), (dt.date(2024, 1, 7), "RAINY\t")], "d date, w string")
    got = df.select(iso_weekday("d").alias("wd"), clean_label("w").alias("w")).collect()
    assert [(r.wd, r.w) for r in got] == [(1, "sunny"), (7, "rainy")]


def test_uuid_spellings(spark):
    u = "de8bf88c-f661-47e4-a291-0f656ed37d47"
    cases = [
        (u, True), (u.upper(), True), ("{" + u + "}", True), ("urn:uuid:" + u, True),
        (u.replace("-", ""), True), (" " + u, False), ("kitchen_lead", False), ("", False), (None, False),
        ("{" + u, False), (u[:-1], False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(is_uuid_text("t")).collect()]
    assert got == [e for _, e in cases]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 1)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2024, 2, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
