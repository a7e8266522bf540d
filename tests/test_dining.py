from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewise.plans import dining
from tests.compare import assert_same, duck

CASES = [
    (dining.dining_avg_price, dining.AVG_PRICE_SQL, ["restID", "name", "avg_price"]),
    (dining.dining_max_price, dining.MAX_PRICE_SQL, ["restID", "name", "max_price"]),
    (dining.dining_type_count, dining.TYPE_COUNT_SQL, ["restID", "name", "types_served"]),
    (dining.dining_distinct_type_count, dining.DISTINCT_TYPE_COUNT_SQL, ["restID", "name", "types_served"]),
    (dining.dining_priciest_restaurants, dining.PRICIEST_RESTAURANTS_SQL, ["restID", "name", "avg_price"]),
    (dining.dining_price_extremes, dining.PRICE_EXTREMES_SQL, ["restID", "name", "avg_price", "extreme"]),
    (dining.dining_chef_avg_price, dining.CHEF_AVG_PRICE_SQL, ["chefID", "chef_name", "avg_price"]),
    (dining.dining_chef_priciest, dining.CHEF_PRICIEST_SQL, ["chefID", "chef_name", "avg_price"]),
    (dining.dining_approx_median_price, dining.MEDIAN_PRICE_SQL, ["restID", "median_price"]),
    (dining.dining_chef_reach, dining.CHEF_REACH_SQL,
     ["chefID", "chef_name", "n_restaurants", "n_dishes", "n_sales"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, cols):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, cols)


@pytest.mark.parametrize("job,column", [
    (dining.dining_avg_price, "avg_price"),
    (dining.dining_max_price, "max_price"),
    (dining.dining_type_count, "types_served"),
    (dining.dining_distinct_type_count, "types_served"),
    (dining.dining_chef_avg_price, "avg_price"),
])
def test_highest_comes_first(spark, sf_mid, job, column):
    values = [row[column] for row in job(spark, sf_mid).collect() if row[column] is not None]
    assert len(set(values)) > 1 and values == sorted(values, reverse=True)


def test_load_typed_matches_reference(spark, sf_mid, tmp_out):
    out = dining.dining_load_typed(spark, sf_mid, out_dir=tmp_out)
    n = assert_same(out, duck(sf_mid), dining.LOAD_TYPED_SQL,
                    ["restID", "foodID", "date_sold", "logged_at"])
    bad = dining.quarantined_sales(spark, tmp_out)
    total = spark.read.parquet(f"{sf_mid}/serves.parquet").count()
    assert n + bad.count() == total
    assert bad.where(F.col("date_sold").isNull()).count() == 0
    assert bad.where(F.col("rule") != "date_sold").count() == 0


def _small(spark):
    restaurants = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "C")], "restID bigint, name string")
    foods = spark.createDataFrame(
        [(10, "x", "Thai", Decimal("10.00")), (20, "y", "Thai", Decimal("20.00")),
         (30, "z", "thai", Decimal("30.00")), (40, "w", None, Decimal("40.00"))],
        "foodID bigint, name string, type string, price decimal(12,2)")
    # Restaurant 1 sells 10 once; restaurant 2 sells 20, 30, 40; 3 sells 20 twice and an unknown dish.
    serves = spark.createDataFrame(
        [(1, 10), (2, 20), (2, 30), (2, 40), (3, 20), (3, 20), (3, 99)],
        "restID bigint, foodID bigint").withColumn("date_sold", F.lit(None).cast("string")) \
        .withColumn("logged_at", F.lit(None).cast("timestamp_ntz"))
    return restaurants, serves, foods


def test_fanout_and_chef_mean_over_dishes(spark):
    restaurants, serves, foods = _small(spark)
    stats = dining.restaurant_stats(restaurants, serves, foods)
    got = {r.restID: (r.types_served) for r in dining.type_count(stats).collect()}
    assert got == {1: 1, 2: 2, 3: 2}
    got = {r.restID: r.types_served for r in dining.distinct_type_count(stats).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
    chefs = spark.createDataFrame([(7, "Chef")], "chefID bigint, name string")
    works = spark.createDataFrame([(7, 1), (7, 2)], "chefID bigint, restID bigint")
    (row,) = dining.chef_avg_price(dining.chef_stats(chefs, works, stats)).collect()
    assert row.avg_price == pytest.approx(25.0)


def test_priciest_keeps_ties_and_null_mean_empties(spark):
    restaurants, serves, foods = _small(spark)
    stats = dining.restaurant_stats(restaurants, serves, foods)
    # Means: 1 -> 10, 2 -> 30, 3 -> 20.
    assert [r.restID for r in dining.priciest_restaurants(stats).collect()] == [2]
    ext = {r.restID: r.extreme for r in dining.price_extremes(stats).collect()}
    assert ext == {1: "lowest", 2: "highest"}
    nulls = foods.withColumn("price", F.when(F.col("foodID") == 10, None).otherwise(F.col("price")))
    stats2 = dining.restaurant_stats(restaurants, serves, nulls)
    assert dining.priciest_restaurants(stats2).count() == 0


def test_approx_median_is_a_true_median(spark, sf_mid):
    t = {n: spark.read.parquet(f"{sf_mid}/{n}.parquet") for n in ("serves", "foods")}
    med = dining.approx_median_price(t["serves"], t["foods"])
    sold = t["serves"].join(t["foods"], "foodID").where(F.col("price").isNotNull())
    chk = (
        sold.join(med, "restID")
        .groupBy("restID")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("price") <= F.col("median_price"), 1).otherwise(0)).alias("le"),
            F.sum(F.when(F.col("price") >= F.col("median_price"), 1).otherwise(0)).alias("ge"),
        )
    )
    bad = chk.where((F.col("le") < 0.49 * F.col("n")) | (F.col("ge") < 0.49 * F.col("n")))
    assert bad.count() == 0
    assert med.count() == sold.select("restID").distinct().count()


def test_script_run_writes_each_answer_as_its_own_job_would(spark, sf_small, tmp_out):
    got = dining.dining_script_run(spark, sf_small, out_dir=tmp_out)
    want = dining.dining_priciest_restaurants(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    for name, job in [("avg_price", dining.dining_avg_price), ("max_price", dining.dining_max_price),
                      ("type_count", dining.dining_type_count), ("chef_avg_price", dining.dining_chef_avg_price)]:
        written = spark.read.parquet(f"{tmp_out}/{name}")
        expected = job(spark, sf_small)
        assert written.columns == expected.columns, name
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, name


def test_a_large_menu_is_not_listed_for_every_set_of_restaurants(spark):
    """Dishes that chefs' smaller restaurants add are counted; the largest menu is only looked up."""
    from tests.test_plans import plan_of

    restaurants = spark.createDataFrame([(i,) for i in range(6)], "restID long")
    foods = spark.createDataFrame([(i,) for i in range(50)], "foodID long")
    sold = [(0, f) for f in range(40)] + [(r, f) for r in range(1, 6) for f in range(38, 40 + r)]
    serves = spark.createDataFrame(sold * 2, "restID long, foodID long")
    chefs = spark.createDataFrame([(c, f"chef {c}") for c in range(1, 7)], "chefID long, name string")
    worked = [(c, r) for c in range(1, 6) for r in (0, c)] + [(6, 2), (6, 4), (6, 4), (1, None)]
    works = spark.createDataFrame(worked, "chefID long, restID long")
    found = dining.chef_reach(chefs, works, restaurants, serves, foods)
    assert {r["chefID"]: (r["n_restaurants"], r["n_dishes"], r["n_sales"]) for r in found.collect()} == {
        **{c: (2, 40 + c, 2 * (42 + c)) for c in range(1, 6)}, 6: (2, 6, 2 * (4 + 6 + 6))}
    assert "LeftAnti" in plan_of(found)
