"""Column rules on their edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from courtflow.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_shot_zones(spark):
    cases = [
        ((2, 5, 22), "Left Corner 3"), ((25, 13.9, 22), "Right Corner 3"),
        ((24, 30, 24), "Center 3"), ((24, 28, 23), "Center Middy"),
        ((15, 18.9, 16), "In the Paint"), ((33, 5, 9), "In the Paint"),
        ((14.9, 10, 10), "Left Middy"), ((33.1, 10, 10), "Right Middy"),
        ((24, 60, 55), "Center 3"), ((24, 60, None), "Backcourt"), ((None, None, None), "Center Middy"),
    ]
    df = spark.createDataFrame([(float(x) if x is not None else None, float(y) if y is not None else None,
                                 float(d) if d is not None else None) for (x, y, d), _ in cases], "x double, y double, d double")
    got = [r.z for r in df.select(C.shot_zone("x", "y", "d").alias("z")).collect()]
    assert got == [z for _, z in cases]


def test_court_coordinates(spark):
    df = spark.createDataFrame([("top:50px;left:240px;",), ("top:-5px;left:29px;",)], "s string")
    got = df.select(C.shot_x("s").alias("x"), C.shot_y("s").alias("y")).collect()
    assert [(r.x, r.y) for r in got] == [("24.0 ft", "4.97 ft"), ("2.90 ft", "-0.4 ft")]


def test_tooltip_fields(spark):
    # Tooltips made up for the test.
    tips = ["1st quarter, 11:47.0 remaining<br>Ari Vale made 2-pointer from 3 ft<br>lead 2-0",
            "1st overtime, 1:00.0 remaining<br>Ari Vale made 2-pointer from 3 ft",
            "2nd quarter, 0:10.0 remaining<br>Bo Made missed 3-pointer from  ft"]
    df = spark.createDataFrame([(t,) for t in tips], "tip string")
    f = C.shot_fields("tip")
    got = df.select(*[f[k].alias(k) for k in f]).collect()
    assert tuple(got[0]) == (1, "11:47.0", "Ari Vale", "MAKE", 2, "3 ft")
    assert all(v is None for v in got[1])
    assert got[2]["player"] == "Bo Made" and got[2]["distance"] == " ft"


def test_clock_and_seconds(spark):
    df = spark.createDataFrame([("11:47.0",), ("0:45.5",), ("0:00.4",), ("11:47",), ("bad",)], "c string")
    got = df.select(C.clock_tenths("c").alias("t")).select("t", C.whole_seconds("t").alias("s")).collect()
    assert [(r.t, r.s) for r in got] == [(7070, 707), (455, 46), (4, 0), (7070, 707), (None, None)]


def test_roster_cleaning(spark):
    df = spark.createDataFrame(
        [("215 lb", "R", "US US"), ("NaN", "12", None), (None, "3.0", ""), ("n/a", None, "NaN")],
        "w string, e string, n string",
    )
    got = df.select(C.clean_weight("w").alias("w"), C.decode_experience("e").alias("e"),
                    C.country_code("n").alias("n")).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("215.00"), 0, "US"), (Decimal("-1.00"), 12, "ND"), (Decimal("-1.00"), -1, ""), (None, -1, "ND"),
    ]


def test_dates_and_season_label(spark):
    assert one(spark, C.parse_long_date(F.lit("October 25, 1993"))) == dt.date(1993, 10, 25)
    assert one(spark, C.parse_weekday_date(F.lit("Mon, Feb 6, 2017"))) == dt.date(2017, 2, 6)
    assert one(spark, C.parse_long_date(F.lit("not a date"))) is None
    assert one(spark, C.season_label(F.lit(2025))) == "2024-25"
    assert one(spark, C.season_label(F.lit(2000))) == "1999-00"
    assert one(spark, C.season_of_date(F.to_date(F.lit("2024-10-22")))) == 2025


def test_folding_matches_python(spark):
    names = ["Čedo Dérmoino", "Łukas Kast", "Zoë ß", "Đorđe Ørsted", "Plain Name"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.f for r in df.select(C.fold_text("n").alias("f")).collect()]
    assert got == [C.fold_python(n) for n in names]
    assert got[0] == "Cedo Dermoino" and got[2] == "Zoe ss" and got[3] == "Dorde Orsted"
