import datetime as dt

from pyspark.sql import functions as F

from starload.functions import dates
from starload.functions.text import comparable, full_name, stored_length
from starload.operators.calendar import CalendarSpec, calendar_dimension, calendar_key


def test_calendar_default_range_and_golden_days(spark):
    cal = calendar_dimension(spark)
    assert cal.count() == 36526
    rows = {
        r["D_ID"]: r
        for r in cal.where(F.col("D_ID").isin(19960101, 19960107, 20000229, 20001231, 20210101, 20960101)).collect()
    }
    expected = {
        19960101: (1, 2, "Monday"),
        19960107: (2, 1, "Sunday"),
        20000229: (10, 3, "Tuesday"),
        20001231: (54, 1, "Sunday"),
        20210101: (1, 6, "Friday"),
        20960101: (1, 1, "Sunday"),
    }
    for key, (week, weekday, name) in expected.items():
        r = rows[key]
        assert (r["Week"], r["DayofWeek"], r["WeekDayName"]) == (week, weekday, name)
    first = rows[19960101]
    assert first["Date"] == dt.datetime(1996, 1, 1)
    assert (first["Day"], first["Month"], first["MonthName"], first["Quarter"], first["Year"]) == (1, 1, "January", 1, 1996)


def test_week_numbers_match_a_python_count(spark):
    """Sunday-first weeks with 1 January in week 1, checked against a direct count."""
    spec = CalendarSpec(dt.date(1999, 12, 20), 3)
    got = {r["D_ID"]: r["Week"] for r in calendar_dimension(spark, spec).select("D_ID", "Week").collect()}
    day = spec.start
    while day <= spec.end:
        jan1 = dt.date(day.year, 1, 1)
        offset = (jan1.weekday() + 1) % 7  # days since the Sunday on or before 1 January
        assert got[dates.key_of(day)] == ((day - jan1).days + offset) // 7 + 1
        day += dt.timedelta(days=1)


def test_calendar_key_matches_only_midnights_inside_the_calendar(spark):
    spec = CalendarSpec(dt.date(2021, 1, 1), 1)
    df = spark.createDataFrame(
        [
            (dt.datetime(2021, 3, 5),),
            (dt.datetime(2021, 3, 5, 10, 30),),
            (dt.datetime(2020, 12, 31),),
            (dt.datetime(2022, 1, 1),),
            (dt.datetime(2022, 1, 2),),
            (None,),
        ],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(calendar_key(F.col("ts"), spec)).collect()]
    assert got == [20210305, None, None, 20220101, None, None]


def test_calendar_key_equals_a_join_with_the_calendar(spark):
    spec = CalendarSpec(dt.date(2020, 1, 1), 2)
    cal = calendar_dimension(spark, spec).select("D_ID", F.col("Date").alias("ts"))
    probes = spark.range(0, 2000).select(
        (F.lit(dt.datetime(2019, 12, 1)).cast("timestamp_ntz") + F.make_interval(hours=F.col("id") * 11)).alias("ts")
    )
    joined = probes.join(cal, "ts", "left").select("ts", "D_ID")
    projected = probes.select("ts", calendar_key(F.col("ts"), spec).alias("D_ID"))
    assert sorted(joined.collect()) == sorted(projected.collect())


def test_elapsed_years_golden_cases(spark):
    cases = [
        (dt.datetime(1980, 3, 15), dt.datetime(2021, 11, 9), 365136, 41),
        (dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1), 8760, 0),
        (dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1, 6), 8766, 1),
        (dt.datetime(2020, 1, 1, 10, 59), dt.datetime(2020, 1, 1, 11, 1), 1, 0),
        (dt.datetime(2022, 1, 1), dt.datetime(2021, 11, 9), -1272, 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "a timestamp_ntz, b timestamp_ntz")
    h = dates.hours_between(F.col("a"), F.col("b"))
    got = df.select(h.alias("h"), dates.elapsed_years(h).alias("y")).collect()
    assert [(r["h"], r["y"]) for r in got] == [(h, y) for _, _, h, y in cases]
    neg = spark.range(1).select(dates.elapsed_years(F.lit(-8767)).alias("y")).first()["y"]
    assert neg == -1


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("Sam", "Lee"), ("Sam", None), (None, "Lee"), (None, None)], "first string, last string"
    )
    names = [r[0] for r in df.select(full_name(F.col("first"), F.col("last"))).collect()]
    assert names == ["Sam Lee", "Sam ", " Lee", " "]
    t = spark.createDataFrame([("Abc",), ("abc  ",), (" abc",), ("Ünïcode ",)], "s string")
    assert [r[0] for r in t.select(comparable(F.col("s"))).collect()] == ["abc", "abc", " abc", "ünïcode"]
    assert [r[0] for r in t.select(stored_length(F.col("s"))).collect()] == [3, 3, 4, 7]


def test_key_helpers(spark):
    assert dates.previous_day_key(dt.date(2021, 12, 1)) == 20211130
    assert dates.previous_day_key(dt.date(2024, 3, 1)) == 20240229
    assert dates.day_of(20240229) == dt.date(2024, 2, 29)
    df = spark.createDataFrame([(20240229,), (20240300,), (99991231,)], "k int")
    got = [r[0] for r in df.select(dates.key_to_date(F.col("k"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(9999, 12, 31)]


def test_conform_casts_pads_and_orders(spark):
    from pyspark.sql import types as T

    from starload.operators.conform import conform

    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())]
    )
    df = spark.createDataFrame([("7", "x", 1)], "n string, extra string, id string")
    out = conform(df, schema)
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(1, None, 7)]
