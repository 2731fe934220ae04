"""Column helpers on small rows built here (names, phones and addresses are made up)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillstream.functions import dates, money, text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_text_cleaning(spark):
    assert one(spark, text.clean_text("s"), " \t Sam Khan \n", "s string") == "Sam Khan"
    assert one(spark, text.clean_text("s"), "  \t", "s string") is None
    assert one(spark, text.clean_phone("s"), " +92 355 1234567 ", "s string") == "923551234567"
    assert one(spark, text.phone_key("s"), "+92 355 1234567", "s string") == "03551234567"
    assert one(spark, text.phone_key("s"), "(0355) 1234567", "s string") == "03551234567"
    assert one(spark, text.phone_key("s"), "12345", "s string") is None
    assert one(spark, text.fold_key("s"), "  House  12,\tBlock 7 ", "s string") == "house 12, block 7"
    assert one(spark, text.category_key("s"), " BURGERS\t", "s string") == "burgers"
    assert one(spark, text.category_key("s"), "  ", "s string") == "uncategorized"
    assert one(spark, text.capitalize("s"), "sides and dips", "s string") == "Sides and dips"
    assert one(spark, text.capitalize("s"), None, "s string") == ""
    assert one(spark, text.clip("s", 5), "abcdefgh", "s string") == "abcde"
    assert one(spark, text.or_default("s", "General"), "", "s string") == "General"
    assert one(spark, text.html_escape("s"), "<b>&'\"", "s string") == "&lt;b&gt;&amp;&#39;&quot;"


def test_labels(spark):
    assert one(spark, text.category_label("s"), None, "s string") == "Other"
    assert one(spark, text.category_label("s"), "wings", "s string") == "Wings"
    items = spark.createDataFrame([([(2, "House Burger"), (1, "Chips")],)],
                                  "i array<struct<quantity:int,product_name:string>>")
    assert items.select(text.components_label("i")).first()[0] == "2x House Burger, 1x Chips"
    df = spark.createDataFrame([(5, None), (2, "kg")], "q int, u string")
    assert [r[0] for r in df.select(text.quantity_with_unit("q", "u")).collect()] == ["5", "2 kg"]


def test_money(spark):
    df = spark.createDataFrame([(D("2.50"), 2), (D("-354.50"), 1), (D("10.00"), 0)], "s decimal(18,2), n bigint")
    got = df.select(money.average(F.col("s"), F.col("n")).alias("a"), money.whole(F.col("s")).alias("w"),
                    money.money_text(F.col("s")).alias("t"), money.money_grouped(F.col("s") * 1000).alias("g")
                    ).collect()
    assert [r["a"] for r in got] == [D("1.25"), D("-354.50"), D("0.00")]
    assert [r["w"] for r in got] == [3, -355, 10]
    assert got[0]["t"] == "Rs. 3" and got[1]["g"] == "-354,500"


def test_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 3, 1, 23, 59, 59),),
                                (dt.datetime(2024, 3, 2, 0, 0),), (None,)], "t timestamp_ntz")
    assert df.where(dates.on_day("t", "2024-03-01")).count() == 2
    assert df.where(dates.in_days("t", "2024-03-02", "2024-03-01")).count() == 0
    assert [r[0] for r in df.select(dates.hour_label("t")).collect()][:2] == ["00:00", "23:00"]
    assert dates.business_date("2024-03-01T20:00:00Z") == dt.date(2024, 3, 2)
    assert dates.month_so_far("2024-03-15") == (dt.date(2024, 3, 1), dt.date(2024, 3, 15))
    inst = spark.createDataFrame([(dt.datetime(2024, 3, 1, 19, 30, 15, 500000, tzinfo=dt.timezone.utc),)],
                                 "p timestamp")
    assert inst.select(dates.business_wall_clock("p")).first()[0] == dt.datetime(2024, 3, 2, 0, 30, 15)
    back = df.select(dates.utc_wall_clock(dates.ntz_to_instant(F.col("t")))).collect()
    assert [r[0] for r in back] == [r[0] for r in df.collect()]
