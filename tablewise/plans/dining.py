"""Questions about the restaurant menu: prices, dish types and chefs.

Tables: ``restaurants -< serves >- foods`` (one ``serves`` row per sale of a
dish) and ``chefs -< works >- restaurants``. A dish's price is its menu price;
every sale counts, so repeated sales weigh a dish again.

Plan shape. ``serves`` is the large, growing table; everything else is small
per unit of data. Every per-restaurant figure comes from
:func:`restaurant_stats`, which first counts sales per ``(restID, foodID)``
(a hash aggregate combined map-side, so a flagship restaurant with a large
share of sales never sits whole in one task), joins that to ``foods`` and sums
``price * n``. The result holds one row per restaurant, so all later steps --
means, maxima, ``>= ALL`` filters and the chef roll-up -- work on small data.
Sums are exact decimals; a mean is divided once and only then given as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tablewise.functions.dates import sale_date
from tablewise.functions.numbers import as_double, exact_mean
from tablewise.operators import quarantine as qu
from tablewise.operators.extremes import (
    IGNORE_NULLS,
    keep_all_ge,
    label_global_extremes,
)
from tablewise.sources.schemas import SERVES
from tablewise.sources.tables import read_table, read_tables
from tablewise.workspace import new_run_dir, run_concurrently


def restaurant_stats(restaurants: DataFrame, serves: DataFrame, foods: DataFrame) -> DataFrame:
    """Per restaurant with at least one sale joined to a known restaurant and dish:

    ``total`` exact sum of non-NULL prices over sales, ``priced`` number of sales
    with a price, ``max_price``, ``typed`` number of sales whose dish has a type,
    ``types`` number of different non-NULL types, ``n_sales`` joined sales.
    """
    per_dish = serves.groupBy("restID", "foodID").agg(F.count(F.lit(1)).alias("n"))
    priced = per_dish.join(foods.select("foodID", "price", "type"), "foodID")
    n = F.col("n")
    stats = priced.groupBy("restID").agg(
        F.sum(F.col("price") * n).alias("total"),
        F.sum(F.when(F.col("price").isNotNull(), n).otherwise(0)).alias("priced"),
        F.max("price").alias("max_price"),
        F.sum(F.when(F.col("type").isNotNull(), n).otherwise(0)).alias("typed"),
        F.count_distinct("type").alias("types"),
        F.sum(n).alias("n_sales"),
    )
    return restaurants.select("restID", "name").join(stats, "restID")


def _with_mean(stats: DataFrame) -> DataFrame:
    return stats.withColumn("mean", exact_mean(F.col("total"), F.col("priced")))


def avg_price(stats: DataFrame) -> DataFrame:
    """Mean menu price of the dishes each restaurant sold, highest first."""
    return (
        _with_mean(stats)
        .select("restID", "name", as_double(F.col("mean")).alias("avg_price"))
        .orderBy(F.desc("avg_price"))
    )


def max_price(stats: DataFrame) -> DataFrame:
    """Highest menu price among the dishes each restaurant sold, highest first."""
    return stats.select("restID", "name", "max_price").orderBy(F.desc("max_price"))


def type_count(stats: DataFrame) -> DataFrame:
    """As the script counts it: sold rows whose dish has a type, per restaurant."""
    return stats.select("restID", "name", F.col("typed").cast("bigint").alias("types_served")).orderBy(
        F.desc("types_served")
    )


def distinct_type_count(stats: DataFrame) -> DataFrame:
    """Number of different dish types each restaurant sold (types compared as stored)."""
    return stats.select("restID", "name", F.col("types").cast("bigint").alias("types_served")).orderBy(
        F.desc("types_served")
    )


def priciest_restaurants(stats: DataFrame) -> DataFrame:
    """Every restaurant whose exact mean price is ``>= ALL`` restaurants' means.

    Ties are decided on the exact decimal means; a NULL mean anywhere returns no
    row, as SQL's ``>= ALL`` does."""
    kept = keep_all_ge(_with_mean(stats), "mean")
    return kept.select("restID", "name", as_double(F.col("mean")).alias("avg_price"))


def price_extremes(stats: DataFrame) -> DataFrame:
    """Restaurants with the highest or the lowest exact mean price, ties kept,
    labelled 'highest', 'lowest' or 'both'; NULL means are ignored."""
    labelled = label_global_extremes(_with_mean(stats), "mean", nulls=IGNORE_NULLS)
    return labelled.select("restID", "name", as_double(F.col("mean")).alias("avg_price"), "extreme")


def chef_stats(chefs: DataFrame, works: DataFrame, stats: DataFrame) -> DataFrame:
    """Per chef: exact total and count of priced sales over every restaurant the
    chef works at. A repeated ``works`` row counts that restaurant twice."""
    per_chef = (
        works.select("chefID", "restID")
        .join(stats.select("restID", "total", "priced"), "restID")
        .groupBy("chefID")
        .agg(F.sum("total").alias("total"), F.sum("priced").alias("priced"))
    )
    return chefs.select("chefID", F.col("name").alias("chef_name")).join(per_chef, "chefID")


def chef_avg_price(chef_totals: DataFrame) -> DataFrame:
    """Mean price over every dish sold where each chef works (a mean over dishes,
    not a mean of restaurant means), highest first."""
    return (
        _with_mean(chef_totals)
        .select("chefID", "chef_name", as_double(F.col("mean")).alias("avg_price"))
        .orderBy(F.desc("avg_price"))
    )


def chef_priciest(chef_totals: DataFrame) -> DataFrame:
    """Chefs whose exact mean is ``>= ALL`` chefs' means; none if any mean is NULL."""
    kept = keep_all_ge(_with_mean(chef_totals), "mean")
    return kept.select("chefID", "chef_name", as_double(F.col("mean")).alias("avg_price"))


def chef_reach(chefs: DataFrame, works: DataFrame, restaurants: DataFrame, serves: DataFrame,
               foods: DataFrame) -> DataFrame:
    """Per chef with at least one joined sale where they work: the number of
    different restaurants and different dishes behind their figures, and the
    joined sale rows (a repeated ``works`` row counts its sales twice, as in the
    chef's mean price). Sales are first counted per (restaurant, dish). A chef takes
    the number of dishes of their restaurant with the largest menu, plus the dishes
    that only their other restaurants have. These are looked up once for each different
    set of restaurants, so a very large menu is never listed for every set it is in."""
    dishes = (
        serves.groupBy("restID", "foodID").agg(F.count(F.lit(1)).alias("n"))
        .join(foods.select("foodID"), "foodID")
        .join(restaurants.select("restID"), "restID")
    )
    menus = dishes.groupBy("restID").agg(F.count_distinct("foodID").alias("menu"), F.sum("n").alias("n"))
    reach = (
        works.select("chefID", "restID")
        .join(menus, "restID")
        .groupBy("chefID")
        .agg(F.array_sort(F.collect_set(F.struct("menu", "restID"))).alias("rests"),
             F.max("menu").alias("menu"), F.sum("n").alias("n_sales"))
    )
    known = dishes.select("restID", "foodID")
    more = (
        reach.where(F.size("rests") > 1).select("rests").distinct()
        .select("rests", F.element_at("rests", -1)["restID"].alias("largest"),
                F.explode(F.slice("rests", F.lit(1), F.size("rests") - 1)).alias("other"))
        .select("rests", "largest", "other.restID")
        .join(known, "restID")
        .join(known.withColumnRenamed("restID", "largest"), ["largest", "foodID"], "left_anti")
        .groupBy("rests")
        .agg(F.count_distinct("foodID").alias("more"))
    )
    return (
        reach.join(more, "rests", "left")
        .join(chefs.select("chefID", F.col("name").alias("chef_name")), "chefID")
        .select("chefID", "chef_name", F.size("rests").cast("bigint").alias("n_restaurants"),
                (F.col("menu") + F.coalesce("more", F.lit(0))).alias("n_dishes"), "n_sales")
    )


def approx_median_price(serves: DataFrame, foods: DataFrame) -> DataFrame:
    """Median menu price over each restaurant's sales (repeats count), within the
    tolerance an approximate median allows -- here computed exactly.

    Sales are first counted per (restaurant, dish), map-side, and then per
    (restaurant, price), so no single sale row is shuffled. The median is the
    smallest price whose running count reaches half of the restaurant's
    priced sales: at least half of the sales cost at most it, and more than half
    at least it. The running count is a window partitioned by restaurant over
    its distinct prices, a group no larger than the menu."""
    per_dish = serves.groupBy("restID", "foodID").agg(F.count(F.lit(1)).alias("n"))
    per_price = (
        per_dish.join(foods.select("foodID", "price").where(F.col("price").isNotNull()), "foodID")
        .groupBy("restID", "price")
        .agg(F.sum("n").alias("n"))
    )
    running = Window.partitionBy("restID").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("restID")
    ranked = per_price.select(
        "restID", "price", F.sum("n").over(running).alias("upto"), F.sum("n").over(whole).alias("total"))
    return ranked.where(F.col("upto") * 2 >= F.col("total")).groupBy("restID").agg(
        F.min("price").cast("decimal(12,2)").alias("median_price"))


SALES_COLUMNS = ["restID", "foodID", "date_sold", "logged_at"]
CHECKED_SALES = qu.marked_schema(SERVES, "date_sold", DateType())


def mark_sales_dates(serves: DataFrame) -> DataFrame:
    """Sales with ``date_sold`` parsed (NULL stays NULL) and marked typed, or set
    aside with their raw text when it is no real ``M/d/yyyy`` date."""
    return qu.mark(serves.select(*SALES_COLUMNS), "date_sold", sale_date("date_sold"))


# --- jobs over a folder of tables -------------------------------------------


def _stats(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("restaurants", "serves", "foods"))
    return restaurant_stats(t["restaurants"], t["serves"], t["foods"])


def _chef_totals(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("chefs", "works"))
    return chef_stats(t["chefs"], t["works"], _stats(spark, root))


def dining_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean menu price of the dishes each restaurant sold, highest first."""
    return avg_price(_stats(spark, root))


def dining_max_price(spark: SparkSession, root: str) -> DataFrame:
    """Highest menu price among the dishes each restaurant sold, highest first."""
    return max_price(_stats(spark, root))


def dining_type_count(spark: SparkSession, root: str) -> DataFrame:
    """Sold rows whose dish has a type, per restaurant (the script's count)."""
    return type_count(_stats(spark, root))


def dining_distinct_type_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of different dish types each restaurant sold."""
    return distinct_type_count(_stats(spark, root))


def dining_priciest_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants tied for the highest mean price of dishes sold."""
    return priciest_restaurants(_stats(spark, root))


def dining_price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with the highest or the lowest mean price, ties kept."""
    return price_extremes(_stats(spark, root))


def dining_chef_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean price over every dish sold where each chef works, highest first."""
    return chef_avg_price(_chef_totals(spark, root))


def dining_chef_priciest(spark: SparkSession, root: str) -> DataFrame:
    """Chefs tied for the highest mean price over the dishes sold where they work."""
    return chef_priciest(_chef_totals(spark, root))


def dining_chef_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per chef: restaurants, dishes and sale rows behind the chef's mean price."""
    t = read_tables(spark, root, ("chefs", "works", "restaurants", "serves", "foods"))
    return chef_reach(t["chefs"], t["works"], t["restaurants"], t["serves"], t["foods"])


def dining_approx_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median menu price of each restaurant's sales."""
    t = read_tables(spark, root, ("serves", "foods"))
    return approx_median_price(t["serves"], t["foods"])


def load_typed_sales(spark: SparkSession, serves: DataFrame, out_dir: str) -> DataFrame:
    """Check every sale's date in one pass and write ``out_dir/sales``,
    partitioned into typed rows and quarantined rows; return the typed rows."""
    qu.write_marked(mark_sales_dates(serves), f"{out_dir}/sales")
    return typed_sales(spark, out_dir)


def typed_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed sales table written by :func:`load_typed_sales`."""
    return qu.read_typed(spark, f"{out_dir}/sales", CHECKED_SALES, SALES_COLUMNS)


def quarantined_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sales set aside by :func:`load_typed_sales`, with their raw date text."""
    return qu.read_quarantine(spark, f"{out_dir}/sales", CHECKED_SALES, "date_sold", SALES_COLUMNS)


def dining_load_typed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales of ``root``'s serves table, written under ``out_dir``
    (a fresh folder under the shared checkpoint root by default)."""
    out_dir = out_dir or new_run_dir(spark, "dining_load_typed")
    return load_typed_sales(spark, read_table(spark, root, "serves"), out_dir)


def dining_script_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole dining script.

    Computes the per-restaurant statistics once and writes them, then derives
    and writes the mean price, maximum price, type count and chef mean tables
    from that written table, and returns the restaurants tied for the highest
    mean. Writing the statistics cuts the lineage, so each answer reads a small
    table instead of re-joining the sales; the answers are written as
    concurrent Spark jobs.
    """
    out_dir = out_dir or new_run_dir(spark, "dining_script_run")
    stats_path = f"{out_dir}/restaurant_stats"
    _stats(spark, root).write.parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    t = read_tables(spark, root, ("chefs", "works"))
    answers = {
        "avg_price": avg_price(stats),
        "max_price": max_price(stats),
        "type_count": type_count(stats),
        "chef_avg_price": chef_avg_price(chef_stats(t["chefs"], t["works"], stats)),
        "priciest_restaurants": priciest_restaurants(stats),
    }
    run_concurrently([(lambda n=n, df=df: df.write.parquet(f"{out_dir}/{n}")) for n, df in answers.items()])
    return spark.read.parquet(f"{out_dir}/priciest_restaurants")


# --- reference SQL (DuckDB dialect), over the raw tables as views ------------

_MENU = """
    from restaurants r
    join serves s on r.restID = s.restID
    join foods f on f.foodID = s.foodID
"""

AVG_PRICE_SQL = f"""
select r.restID, r.name, avg(f.price)::double as avg_price
{_MENU}
group by r.restID, r.name
"""

MAX_PRICE_SQL = f"""
select r.restID, r.name, max(f.price) as max_price
{_MENU}
group by r.restID, r.name
"""

TYPE_COUNT_SQL = f"""
select r.restID, r.name, count(f.type) as types_served
{_MENU}
group by r.restID, r.name
"""

DISTINCT_TYPE_COUNT_SQL = f"""
select r.restID, r.name, count(distinct f.type) as types_served
{_MENU}
group by r.restID, r.name
"""

PRICIEST_RESTAURANTS_SQL = f"""
select r.restID, r.name, avg(f.price)::double as avg_price
{_MENU}
group by r.restID, r.name
having avg(f.price) >= all (
    select avg(f.price) {_MENU} group by r.restID, r.name
)
"""

PRICE_EXTREMES_SQL = f"""
with m as (
    select r.restID, r.name, avg(f.price) as a
    {_MENU}
    group by r.restID, r.name
), b as (select max(a) as hi, min(a) as lo from m)
select restID, name, a::double as avg_price,
       case when a = hi and a = lo then 'both' when a = hi then 'highest' else 'lowest' end as extreme
from m, b
where a = hi or a = lo
"""

_CHEF_ROWS = """
    from chefs c
    join works w on c.chefID = w.chefID
    join restaurants r on r.restID = w.restID
    join serves s on r.restID = s.restID
    join foods f on f.foodID = s.foodID
"""

CHEF_AVG_PRICE_SQL = f"""
select c.chefID, c.name as chef_name, avg(f.price)::double as avg_price
{_CHEF_ROWS}
group by c.chefID, c.name
"""

CHEF_PRICIEST_SQL = f"""
select c.chefID, c.name as chef_name, avg(f.price)::double as avg_price
{_CHEF_ROWS}
group by c.chefID, c.name
having avg(f.price) >= all (select avg(f.price) {_CHEF_ROWS} group by c.chefID, c.name)
"""

CHEF_REACH_SQL = f"""
select c.chefID, c.name as chef_name, count(distinct r.restID) as n_restaurants,
       count(distinct f.foodID) as n_dishes, count(*) as n_sales
{_CHEF_ROWS}
group by c.chefID, c.name
"""

MEDIAN_PRICE_SQL = """
select s.restID, quantile_disc(f.price, 0.5) as median_price
from serves s join foods f on s.foodID = f.foodID
where f.price is not null
group by s.restID
"""

LOAD_TYPED_SQL = """
select restID, foodID, try_strptime(date_sold, '%m/%d/%Y')::date as date_sold, logged_at
from serves
where date_sold is null
   or (regexp_full_match(date_sold, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       and try_strptime(date_sold, '%m/%d/%Y') is not null)
"""
