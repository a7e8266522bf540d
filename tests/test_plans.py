"""Physical-plan checks: the shapes that matter at scale, not just the answers."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tablewise.plans import dining, film, market, market_audit

# Operators that move every row through one place or through Python row by row.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "WindowGroupLimit")

JOBS = [
    dining.dining_avg_price, dining.dining_priciest_restaurants, dining.dining_chef_priciest,
    dining.dining_price_extremes, dining.dining_approx_median_price, dining.dining_chef_reach,
    market.market_out_of_stock, market.market_unlisted_products, market.market_purchase_count_except,
    market.market_bought_x_not_y, market.market_discounted_prices, market.market_customer_purchases,
    market.market_annual_value, market.market_top_annual_value, market.market_top_annual_revenue,
    market.market_cheapest_shipping, market.market_shipping_method_extremes,
    market.market_top_product_sellers, market.market_best_category, market.market_spend_extremes,
    market.market_top_bottom_spenders, market.market_unsold_listings, market.market_orders_without_buyer,
    market.market_merchant_state_revenue,
    market.market_multi_buyer_orders, market.market_product_buyer_counts,
    market.market_approx_buyers_per_product, market.market_top_products_by_lines,
    market.market_approx_top_products, market.market_out_of_stock_current, market.place_late_arrivals,
    market.sell_listing_history,
    market_audit.market_primary_key_audit, market_audit.market_foreign_key_audit,
    market_audit.market_domain_audit, market_audit.market_range_audit, market_audit.market_date_text_audit,
]


def plan_of(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_task_or_row_python_operators(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"
    assert not unpartitioned_windows(plan_of(job(spark, sf_small), "simple")), job.__name__


def unpartitioned_windows(plan: str) -> list:
    """Window operators without a partition list; Spark prints the order list
    straight after the window expressions then, and every row goes to one task."""
    bad = []
    for line in plan.splitlines():
        if " Window [" not in line:
            continue
        groups = re.findall(r"\], \[([^\]]*)\]?", line)
        if groups and (" ASC" in groups[0] or " DESC" in groups[0]):
            bad.append(line.strip())
    return bad


def test_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    glob = spark.range(5).withColumn("c", F.sum("id").over(Window.orderBy("id")))
    part = spark.range(5).withColumn("c", F.sum("id").over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(plan_of(glob, "simple"))
    assert not unpartitioned_windows(plan_of(part, "simple"))


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(market.market_out_of_stock(spark, sf_small))
    assert "EqualTo(quantity_available,0)" in plan
    assert "ReadSchema: struct<pid:bigint,name:string>" in plan
    assert "description" not in plan
    plan = plan_of(market.market_customer_purchases(spark, sf_small, customer="Someone"))
    assert "EqualTo(fullname,Someone)" in plan


def test_all_filter_is_a_scalar_subquery(spark, sf_small):
    plan = plan_of(dining.dining_priciest_restaurants(spark, sf_small))
    assert "Subquery" in plan and "CartesianProduct" not in plan


def test_order_lines_cross_the_network_once(spark, sf_small):
    plan = plan_of(market.market_annual_revenue(spark, sf_small))
    by_order = [line for line in plan.splitlines()
                if "hashpartitioning(oid" in line and "REPARTITION_BY_COL" in line]
    # contain and place are each partitioned by oid exactly once; the per-(oid, pid)
    # aggregate and the join on oid reuse that partitioning.
    assert len(by_order) == 2
    assert not [line for line in plan.splitlines() if "hashpartitioning(oid" in line and "pid" in line]


def test_film_rules_cover_every_table(spark):
    assert {r.table for r in film.FILM_RULES} == set(film.FILM_TABLES)


@contextlib.contextmanager
def session_conf(spark, conf: dict):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_product_join_is_split_by_adaptive_execution(spark, sf_mid):
    """With thresholds shrunk so this small table counts as large, the join of
    order lines to listings on the best-selling product is planned as a skew join."""
    from tablewise.sources.tables import read_tables

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    t = read_tables(spark, sf_mid, ("merchants", "sell", "contain", "shop_orders", "place"))
    with session_conf(spark, small):
        df = market.sales_fact(t["merchants"], t["sell"], t["contain"], t["shop_orders"], t["place"])
        df.collect()
        assert "SortMergeJoin(skew=true) [pid" in plan_of(df, "simple")


@pytest.mark.parametrize("by", ["sales_year", "cid", None])
def test_order_lines_are_spread_by_their_number(spark, monkeypatch, by):
    """Ids take few bytes, so the number of tasks has to follow the rows; repeated and NULL ids included."""
    from collections import Counter

    ids = [i % 97 if i % 13 else None for i in range(3000)]
    contain = spark.createDataFrame([(i % 500, pid) for i, pid in enumerate(ids)], "oid long, pid long")
    orders = spark.createDataFrame([(i % 450,) for i in range(600)], "oid long")
    placed = [(i % 480, i % 31 if i % 7 else None, f"{2000 + i % 3}-01-02") for i in range(900)]
    place = spark.createDataFrame(placed, "oid long, cid long, order_date string")
    few = Counter(market.line_weights(contain, orders, place, by).collect())
    monkeypatch.setattr(market, "ROWS_PER_TASK", 100)
    spread = market.line_weights(contain, orders, place, by)
    assert Counter(spread.collect()) == few and few
    by_order = [line for line in plan_of(spread).splitlines() if "hashpartitioning(oid" in line]
    assert by_order and all(", 39)" in line and "REPARTITION_BY_NUM" in line for line in by_order)


def test_customer_spend_is_spread_by_the_rows_that_its_join_makes(spark, monkeypatch):
    """Also a product on most order lines is joined in several tasks; repeated and NULL ids included."""
    ids = [0 if i % 3 else i % 17 or None for i in range(1000)]
    contain = spark.createDataFrame([(i % 200, pid) for i, pid in enumerate(ids)], "oid long, pid long")
    orders = spark.createDataFrame([(i % 190,) for i in range(200)], "oid long")
    place = spark.createDataFrame([(i % 195, i % 31 if i % 7 else None, "2001-02-03") for i in range(300)],
                                  "oid long, cid long, order_date string")
    buyers = spark.createDataFrame([(i, f"buyer {i % 11}") for i in range(30)], "cid long, fullname string")
    merchants = spark.createDataFrame([(i, f"shop {i % 3}") for i in range(4)], "mid long, name string")
    products = spark.createDataFrame([(i % 16, f"item {i % 5}") for i in range(18)], "pid long, name string")
    sell = spark.createDataFrame([(m, p) for m in range(4) for p in range(17)], "mid long, pid long").selectExpr(
        "mid", "pid", "cast(if(pid = 3, null, mid + pid) as decimal(12,2)) as price", "pid + 1 as quantity_available")

    def found():
        return (market.merchant_customer_totals(merchants, sell, products, contain, orders, place, buyers),
                market.product_buyer_counts(products, contain, orders, place, buyers))

    whole = [sorted(map(str, df.collect())) for df in found()]
    monkeypatch.setattr(market, "ROWS_PER_TASK", 100)
    spend, counts = found()
    assert [sorted(map(str, df.collect())) for df in (spend, counts)] == whole and all(whole)
    # Four listings of each product make 4,000 rows of 1,000 order lines.
    assert "hashpartitioning(merchant" in plan_of(spend) and ", 40)" in plan_of(spend)
    assert "hashpartitioning(pid" in plan_of(spend) and "part#" in plan_of(spend)
    assert any("hashpartitioning(product" in x and ", 10)" in x for x in plan_of(counts).splitlines())


def test_customers_are_named_before_listings_multiply_the_rows(spark, sf_small, monkeypatch):
    """Each joined row is shuffled once, to its merchant and customer, and never by the customer's id."""
    monkeypatch.setattr(market, "ROWS_PER_TASK", 1000)
    plan = plan_of(market.market_merchant_customer_spend(spark, sf_small), "simple")
    above_listings = plan.split("[pid")[0]
    assert above_listings.count("hashpartitioning(") == 1 and "hashpartitioning(merchant" in above_listings


@pytest.mark.parametrize("nulls", ["sql_all", "ignore_nulls"])
def test_group_extremes_work_out_their_rows_once(spark, nulls):
    """The summaries read the rows that were already shuffled; groups without a key included."""
    from pyspark.sql import functions as F

    from tablewise.operators.extremes import keep_group_extremes

    rows = spark.range(4000).selectExpr("if(id % 5 = 0, null, id % 5) as g", "id % 700 as who", "id as x")
    totals = rows.groupBy("g", "who").agg(F.sum("x").alias("x"))
    some, few = (keep_group_extremes(totals, ["g"], "x", nulls=nulls, few_groups=few) for few in (False, True))
    assert sorted(map(str, few.collect())) == sorted(map(str, some.collect()))
    # Rows without a key are compared with nothing: SQL keeps them all.
    assert few.where("g is null").count() == (140 if nulls == "sql_all" else 0)
    assert few.where("g is not null").count() == 8
    few.collect()
    final = plan_of(few, "simple").split("Initial Plan")[0]
    assert "ReusedExchange" in final and "SortMergeJoin" not in final


def test_spend_extremes_are_not_worked_out_again_to_be_sorted(spark, sf_small):
    plan = plan_of(market.market_spend_extremes(spark, sf_small), "simple")
    below_sort = plan.split("rangepartitioning(merchant")[1].split("Join")[0]
    assert "hashpartitioning(customer" in below_sort
