from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tablewise.functions.dates import order_date, sale_date
from tablewise.functions.numbers import exact_mean, format_money, scale_money


def test_money_text_has_separators_two_decimals_and_rounds_half_up(spark):
    df = spark.createDataFrame([(D("10000.00"),), (D("-5.50"),), (D("1234567.89"),), (D("0.125"),)],
                               "x decimal(14,3)")
    got = [r.t for r in df.select(format_money(F.col("x")).alias("t")).collect()]
    assert got == ["10,000.00", "-5.50", "1,234,567.89", "0.13"]


def test_equal_fractions_give_equal_exact_means(spark):
    # 1/3 and 2/6 (in cents) must tie exactly; a floating sum could split them.
    df = spark.createDataFrame([(D("1.00"), 3), (D("2.00"), 6), (D("1.01"), 3)], "total decimal(22,2), n bigint")
    means = [r.m for r in df.select(exact_mean(F.col("total"), F.col("n")).alias("m")).collect()]
    assert means[0] == means[1] and means[2] > means[0]
    zero = spark.createDataFrame([(D("1.00"), 0)], "total decimal(22,2), n bigint")
    assert zero.select(exact_mean(F.col("total"), F.col("n")).alias("m")).first().m is None


@pytest.mark.parametrize("price,factor,want", [("0.05", 0.5, "0.03"), ("10.00", 0.8, "8.00"),
                                               ("0.01", 0.5, "0.01"), ("-0.05", 0.5, "-0.03")])
def test_scaled_money_rounds_half_away_from_zero(spark, price, factor, want):
    df = spark.createDataFrame([(D(price),)], "p decimal(12,2)")
    assert str(df.select(scale_money(F.col("p"), factor).alias("s")).first().s) == want


def test_sale_and_order_dates_parse_only_their_own_shape(spark):
    df = spark.createDataFrame([("1/5/2020", "2020-01-05"), ("2020-01-05", "1/5/2020"), (None, None)],
                               "s string, o string")
    rows = df.select(sale_date("s").alias("s"), order_date("o").alias("o")).collect()
    assert [(r.s is not None, r.o is not None) for r in rows] == [(True, True), (False, False), (False, False)]
