"""Market jobs on small tables built here, with the answers worked out by hand."""

from __future__ import annotations

import os

from tablewise.operators.extremes import keep_group_extremes
from tablewise.plans import film, market, market_script


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_sellers_of_the_most_ordered_product(spark):
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "pid long, category string")
    # Products 1 and 2 are on two order lines each, product 3 on one.
    contain = spark.createDataFrame([(10, 1), (11, 1), (10, 2), (12, 2), (12, 3), (99, 3)], "oid long, pid long")
    orders = spark.createDataFrame([(10,), (11,), (12,)], "oid long")
    sell = spark.createDataFrame([(5, 1), (6, 2), (5, 3)], "mid long, pid long")
    merchants = spark.createDataFrame([(5, "Five"), (6, "Six")], "mid long, name string")
    found = market.top_product_sellers(products, contain, orders, sell, merchants)
    assert _rows(found) == [("Five", "A"), ("Six", "B")]


def test_copies_by_allowed_rental_period(spark):
    store = spark.createDataFrame([(1,), (2,)], "store_id long")
    staff = spark.createDataFrame([(1, "Mike"), (2, "Jon")], "store_id long, first_name string")
    inventory = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7)], "store_id long, film_id long")
    films = spark.createDataFrame([(7, "Long", 10), (8, "Short", 3)], "film_id long, title string, rental_duration int")
    assert _rows(film.store_duration_count(store, staff, inventory, films, "Mike", 10)) == [(1, 2)]


def test_answers_are_sorted_by_names(spark, sf_mid):
    for job, columns in (
        (market.market_annual_value, ("merchant", "sales_year")),
        (market.market_spend_extremes, ("merchant", "customer")),
    ):
        keys = [tuple(row[c] for c in columns) for row in job(spark, sf_mid).collect()]
        keys = [key for key in keys if None not in key]
        assert len(keys) > 1 and keys == sorted(keys)


def test_sales_fact_without_placements_is_empty(spark, sf_small, tmp_out):
    for name in ("merchants", "sell", "contain", "shop_orders", "place"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.limit(0) if name == "place" else table).write.parquet(f"{tmp_out}/in/{name}.parquet")
    assert market.market_sales_fact_build(spark, f"{tmp_out}/in", f"{tmp_out}/out").count() == 0


def test_second_discount_run_gives_the_same_prices(spark, sf_small, tmp_out):
    first = _rows(market.market_discount_apply(spark, sf_small, out_dir=tmp_out).select("mid", "pid", "price").dropna())
    again = market.market_discount_apply(spark, sf_small, out_dir=tmp_out).select("mid", "pid", "price").dropna()
    assert _rows(again) == first


def test_script_takes_the_questions_parameters(spark, sf_small, tmp_out):
    run = market_script.market_script_run(spark, sf_small, tmp_out, merchant="HP", customer="nobody")
    counts = {r.query_name: r.n_rows for r in run.collect()}
    assert counts["market_discounted_prices"] == counts["market_customer_purchases"] == 0


def test_frequent_products_are_counted_exactly(spark):
    contain = spark.createDataFrame([(i, 1 if i % 2 else i) for i in range(200)] + [(0, None)], "oid long, pid long")
    assert _rows(market.approx_top_products(contain, 0.25)) == [(1, 100)]


def test_group_extremes_leave_input_columns_alone(spark):
    rows = spark.createDataFrame([("a", 1, 7), ("a", 2, 8), ("b", 5, 9)], "g string, x int, n int")
    assert _rows(keep_group_extremes(rows, ["g"], "x", lowest=False)) == [("a", 2, 8), ("b", 5, 9)]


def test_spend_extremes_are_sorted_by_both_names(spark, sf_small):
    found = [(r.merchant or "", r.customer or "") for r in market.market_spend_extremes(spark, sf_small).collect()]
    assert found and found == sorted(found)
