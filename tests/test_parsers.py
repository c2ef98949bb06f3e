"""The text parsers on the archive's odd values."""

from paddock.functions import age_in_years, hash_below, parse_date, parse_duration_ms, parse_int32, second_place


def test_int32(spark):
    cases = {"92456": 92456, " 92456 ": 92456, "+5": 5, "-7": -7, "007": 7, "2147483647": 2147483647,
             "2147483648": None, "9999999999": None, "92456.0": None, "1:32.456": None, "\\N": None,
             "": None, "1 2": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_int32("s").alias("v")).collect()}
    assert got == cases


def test_dates(spark):
    import datetime as dt
    cases = {"2010-06-10": dt.date(2010, 6, 10), "2024-02-29": dt.date(2024, 2, 29), "2010-02-30": None,
             "15/10/1978": None, "2010-6-1": None, "2010-06-10 ": None, "\\N": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_date("s").alias("v")).collect()}
    assert got == cases


def test_durations(spark):
    cases = {"22.345": 22345, "16:44.718": 1004718, "1:02.001": 62001, "22.3": None, "\\N": None,
             "abc": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_duration_ms("s").alias("v")).collect()}
    assert got == cases


def test_age_ignores_leap_days(spark):
    df = spark.createDataFrame([("2010-06-10", "1980-06-15"), ("2000-01-01", "2001-01-01"), (None, "1980-01-01")],
                               "day string, dob string")
    got = [r.age for r in df.select(age_in_years(parse_date("day"), parse_date("dob")).alias("age")).collect()]
    assert got == [30, -1, None]


def test_second_place_and_hash(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "resultId long, p int")
    rows = df.select(second_place("p").alias("s"), hash_below("resultId", 42, 1.0).alias("all"),
                     hash_below("resultId", 42, 0.0).alias("none")).collect()
    assert [r.s for r in rows] == [1, 0, 0]
    assert all(r.all for r in rows) and not any(r.none for r in rows)


def test_integer_text_must_end_with_its_digits(spark):
    from paddock.functions import parse_int32
    rows = spark.createDataFrame([("123",), ("123\n",), (" 123 ",)], "t string").select(parse_int32("t")).collect()
    assert [r[0] for r in rows] == [123, None, 123]
