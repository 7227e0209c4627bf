"""Per-source date keys, including malformed inputs kept or rejected on purpose."""

from pyspark.sql import functions as F

from yorumflow.functions import dates as D


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    cols = fn(F.col("raw"))
    return [tuple(r) for r in df.select("raw", *[c.alias(f"c{i}") for i, c in enumerate(cols)]).collect()]


def test_iso_day_keeps_local_day(spark):
    rows = dict((r[0], r[1:]) for r in _eval(spark, ["2022-12-21T23:59:00+03:00", "2023-00-05T01:00"], D.iso_day))
    assert rows["2022-12-21T23:59:00+03:00"][0] == "2022-12-21"
    assert str(rows["2022-12-21T23:59:00+03:00"][1]) == "2022-12-21"
    assert rows["2023-00-05T01:00"] == ("2023-00-05", None)


def test_turkish_dates(spark):
    vals = ["5 Mart 2022 tarihinde", "Türkiye'de 5 Mart 2022 tarihinde", "5 March 2023",
            "Birleşik Krallık'ta 5 Mart 2022", None, "12 Aralık 2021"]
    rows = {r[0]: r[1:] for r in _eval(spark, vals, D.turkish_date)}
    assert rows["5 Mart 2022 tarihinde"][0] == "2022-03-05"
    assert rows["Türkiye'de 5 Mart 2022 tarihinde"][0] == "2022-03-05"
    assert rows["5 March 2023"] == ("2023-00-05", None)
    assert rows["Birleşik Krallık'ta 5 Mart 2022"] == ("Mart-00-Krallık'ta", None)
    assert rows[None][0] == "1900-01-01"
    assert rows["12 Aralık 2021"][0] == "2021-12-12"


def test_dayfirst_dates(spark):
    vals = ["21.12.2022 10:15", "21/12/2022", "31/02/2022", "5/3/2022", "07.01.2023"]
    rows = {r[0]: r[1:] for r in _eval(spark, vals, D.dayfirst_date)}
    assert rows["21.12.2022 10:15"][0] == "2022-12-21"
    assert rows["21/12/2022"][0] == "2022-12-21"
    assert rows["31/02/2022"] == (None, None)
    assert rows["5/3/2022"] == (None, None)
    assert rows["07.01.2023"][0] == "2023-01-07"


def test_iso_timestamps(spark):
    vals = ["2022-12-21T09:30:00", "2022-12-21T00:00:00", "2022-12-21T09:30:00+03:00",
            "2022-12-21T09:30:00Z", None, "garbage", "2022-12-21T09:30:00.250"]
    rows = {r[0]: r[1:] for r in _eval(spark, vals, D.iso_timestamp)}
    assert rows["2022-12-21T09:30:00"][0] == "2022-12-21T09:30:00"
    assert rows["2022-12-21T09:30:00"][0] > "2022-12-21"
    assert rows["2022-12-21T00:00:00"][0] == "2022-12-21"
    assert not rows["2022-12-21T00:00:00"][0] > "2022-12-21"
    assert rows["2022-12-21T09:30:00+03:00"][2] == "zoned_timestamp"
    assert rows["2022-12-21T09:30:00Z"][2] == "zoned_timestamp"
    assert rows[None][2] == "bad_date"
    assert rows["garbage"][2] == "bad_date"
    assert rows["2022-12-21T09:30:00.250"][0] == "2022-12-21T09:30:00.250"


def test_iso_timestamps_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r[0]: r[1] for r in _eval(spark, ["2022-03-13T02:30:00", "2022-03-13T02:30", "2022-03-13"], D.iso_timestamp)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {"2022-03-13T02:30:00": "2022-03-13T02:30:00", "2022-03-13T02:30": "2022-03-13T02:30:00", "2022-03-13": "2022-03-13"}
