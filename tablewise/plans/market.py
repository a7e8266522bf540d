"""Questions about the electronics marketplace.

Tables: ``merchants -< sell >- products -< contain >- shop_orders -< place >- buyers``.
An order line (``contain``) names no merchant or price, so joining it to ``sell``
on ``pid`` credits the line to every listing of the product; totals are
attributed and must never be summed across merchants.

Plan shape. ``contain`` is by far the largest table, with one best-selling
product on about a tenth of all lines, and the joins fan out (every listing of a
product, every placement of an order). The plans therefore aggregate early
(eager aggregation, Yan and Larson, VLDB 1995): order rows and placements are
each counted per join key, joined to the order lines on ``oid`` once, and reduced
to a weight ``n`` per ``(pid, sales_year)`` or per ``(pid, cid)`` -- the number of
joined rows each combination stands for. Only then are listings joined on
``pid``, and sums become ``sum(n * price)``. This is exact: a sum over the fully
joined rows equals the weighted sum, and the weights are plain counts. Hash
aggregation combines map-side, so the hot product never sits whole in one task;
the remaining joins are left to adaptive execution, which broadcasts a side
only after measuring it and splits skewed join partitions.

All money arithmetic is exact decimal; means are divided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.dates import order_date
from tablewise.functions.numbers import (
    VALUE_SUM,
    as_double,
    exact_factor,
    exact_mean,
    format_money,
    scale_money,
)
from tablewise.operators.extremes import (
    IGNORE_NULLS,
    SQL_ALL,
    keep_all_ge,
    keep_group_extremes,
    label_global_extremes,
)
from tablewise.operators.ranking import first_row, latest_versions, top_k_with_ties
from tablewise.sources.tables import read_table, read_tables
from tablewise.sources.versions import read_latest, write_next_version
from tablewise.workspace import new_run_dir

#: Rows of ids that one task groups and joins.
ROWS_PER_TASK = 1_000_000

# --- shared building blocks ---------------------------------------------------


def _count(name: str = "c") -> Column:
    return F.count(F.lit(1)).alias(name)


def tasks_for(*tables: DataFrame, times: int = 1) -> int | None:
    """How many tasks the rows of some tables are to be spread over; None while
    Spark's own number will do. Ids compress so well that adaptive execution, which
    goes by bytes, would put hundreds of millions of them into a few tasks. ``times`` is what a join
    in the same tasks makes of each row."""
    rows = times * sum(table.count() for table in tables)
    if rows <= ROWS_PER_TASK:
        return None
    return max(-(-rows // ROWS_PER_TASK), tables[0].sparkSession.sparkContext.defaultParallelism)


def _spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def order_lines(contain: DataFrame, tasks: int | None = None) -> DataFrame:
    """The order lines of known products: ``oid, pid``.

    ``contain`` is hash-partitioned by ``oid`` once, which is exactly what the joins on
    ``oid`` need, so the largest table crosses the network a single time.
    Partitioning by order (not product) also keeps the best-selling product
    spread over all tasks. Few orders name a product twice, so lines aren't counted first."""
    return contain.select("oid", "pid").where(F.col("pid").isNotNull()).transform(_spread, tasks, "oid")


def order_rows(shop_orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per ``oid``: ``c_o``, how many ``shop_orders`` rows carry it."""
    orders = shop_orders.select("oid")
    if tasks:
        orders = orders.repartition(tasks, "oid")
    return orders.groupBy("oid").agg(_count("c_o"))


def order_placements(shop_orders: DataFrame, place: DataFrame, by: str | None,
                     tasks: int | None = None) -> DataFrame:
    """Per ``oid`` (and ``by``: ``'sales_year'``, ``'cid'`` or None): ``w``, the
    number of joined ``shop_orders x place`` row pairs. A repeated order id or
    placement multiplies, as in the inner join. Placements are partitioned by
    ``oid`` to line up with :func:`order_lines`."""
    if by == "sales_year":
        placed = place.select("oid", F.year(order_date("order_date")).alias("sales_year"))
    elif by == "cid":
        placed = place.select("oid", "cid").where(F.col("cid").isNotNull())
    else:
        placed = place.select("oid")
    keys = ["oid"] + ([by] if by else [])
    placed = _spread(placed, tasks, "oid").groupBy(*keys).agg(_count("c_p"))
    return order_rows(shop_orders, tasks).join(placed, "oid").select(
        *keys, (F.col("c_o") * F.col("c_p")).alias("w")
    )


def named_placements(shop_orders: DataFrame, place: DataFrame, buyers: DataFrame,
                     tasks: int | None = None) -> DataFrame:
    """Per ``(oid, customer)``: ``w``, the number of joined ``shop_orders x place x buyers``
    rows with that full name."""
    placed = place.select("oid", "cid").where(F.col("cid").isNotNull())
    names = buyers.select("cid", F.col("fullname").alias("customer"))
    if tasks:
        placed, names = placed.repartition(tasks, "cid"), names.repartition(tasks, "cid")
    placed = placed.join(names, "cid").transform(_spread, tasks, "oid").groupBy("oid", "customer").agg(_count("c_p"))
    return order_rows(shop_orders, tasks).join(placed, "oid").select(
        "oid", "customer", (F.col("c_o") * F.col("c_p")).alias("w"))


def line_weights(contain: DataFrame, shop_orders: DataFrame, place: DataFrame, by: str | None,
                 pids: DataFrame | None = None) -> DataFrame:
    """Per ``(pid, by)`` (or per ``pid`` when ``by`` is None): ``n``, the number
    of joined ``contain x shop_orders x place`` rows. Lines with a NULL ``pid``
    can never join a listing and are dropped. ``pids`` restricts the products."""
    tasks = tasks_for(contain, place)
    if pids is not None:
        contain = contain.join(pids.select("pid"), "pid", "left_semi")
    keys = ["pid"] + ([by] if by else [])
    joined = order_lines(contain, tasks).join(order_placements(shop_orders, place, by, tasks), "oid")
    if tasks and by == "cid":
        # Nearly every pair of product and buyer is new, so counting before the shuffle saves nothing.
        joined = joined.select(*keys, "w").repartition(tasks, *keys)
    return joined.groupBy(*keys).agg(F.sum("w").alias("n"))


def listings(sell: DataFrame, merchants: DataFrame) -> DataFrame:
    """``sell`` rows of known merchants with the merchant's name."""
    return sell.select("mid", "pid", "price", "quantity_available").join(
        merchants.select("mid", F.col("name").alias("merchant")), "mid"
    )


def listings_per_product(sell: DataFrame) -> int:
    """How many listings a listed product has on average, rounded up; at least 1."""
    mean = F.ceil(F.try_divide(F.count("pid"), F.count_distinct("pid")))
    return sell.agg(mean).first()[0] or 1


def hot_products(contain: DataFrame, sell: DataFrame) -> DataFrame:
    """Products whose order lines and listings make more rows than one task is to join:
    ``parts``, how many tasks they need."""
    lines = contain.where(F.col("pid").isNotNull()).groupBy("pid").agg(_count("lines"))
    listed = sell.groupBy("pid").agg(_count("listed"))
    parts = F.ceil(F.col("lines") * F.col("listed") / ROWS_PER_TASK).cast("int").alias("parts")
    return lines.join(listed, "pid").select("pid", parts).where("parts > 1")


def by_merchant_name(per_mid: DataFrame, merchants: DataFrame, keys, sums,
                     tasks: int | None = None) -> DataFrame:
    """Re-key totals computed per merchant id (``mid`` plus ``keys``) by merchant
    name: attach the name, then add up again, so namesakes merge.

    The large aggregation upstream then groups on a number instead of a name,
    and the names join the already-aggregated rows only. Groups whose ``mid``
    names no merchant drop out, as in the inner join. ``tasks`` spreads groups too many
    for Spark's own number of tasks."""
    named = per_mid.join(merchants.select("mid", F.col("name").alias("merchant")), "mid")
    if tasks:
        named = named.select("merchant", *keys, *sums).repartition(tasks, "merchant", *keys)
    return named.groupBy("merchant", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def product_copies(products: DataFrame, *cols: str) -> DataFrame:
    """Per distinct product row (``pid`` plus ``cols``): ``k``, how often it was sent."""
    return products.groupBy("pid", *cols).agg(_count("k"))


def buyer_ids(buyers: DataFrame) -> DataFrame:
    """Per ``cid``: ``b``, the number of buyer rows with it (1 for a clean key)."""
    return buyers.groupBy("cid").agg(_count("b"))


def purchase_weights(contain, shop_orders, place, buyers, pids: DataFrame | None = None) -> DataFrame:
    """Per ``(pid, cid)`` of a known buyer: ``n`` joined purchase rows.

    ``pids`` (a DataFrame with a ``pid`` column) restricts the order lines
    before anything is shuffled; a question about a few products then moves
    only their lines, and adaptive execution broadcasts the small id set."""
    w = line_weights(contain, shop_orders, place, "cid", pids)
    return w.join(buyer_ids(buyers), "cid").select(
        "pid", "cid", (F.col("n") * F.col("b")).alias("n")
    )


# --- listings and catalogue ---------------------------------------------------


def out_of_stock(merchants: DataFrame, sell: DataFrame, products: DataFrame) -> DataFrame:
    """Joined listings whose stock is exactly 0 (NULL is not 0); repeats kept."""
    return (
        sell.where(F.col("quantity_available") == 0)
        .select("mid", "pid", "quantity_available")
        .join(merchants.select("mid", F.col("name").alias("merchant")), "mid")
        .join(products.select("pid", F.col("name").alias("product")), "pid")
        .select("merchant", "product", "quantity_available")
    )


def unlisted_products(products: DataFrame, sell: DataFrame) -> DataFrame:
    """Distinct (name, description) pairs minus the pairs of listed products,
    as sets with NULLs equal (SQL ``EXCEPT``)."""
    pairs = products.select(F.col("name").alias("product"), "description")
    listed = (
        products.join(sell.select("pid").distinct(), "pid", "left_semi")
        .select(F.col("name").alias("product"), "description")
    )
    return pairs.subtract(listed)


def discounted_prices(products, sell, merchants, merchant: Column | str, category: str,
                      factor=0.8) -> DataFrame:
    """One merchant's listings in one category with ``price * factor`` beside
    the price, exactly (``0.8`` gives ``decimal(14,3)``); nothing is stored."""
    m = merchants.where(F.col("name") == merchant).select("mid", F.col("name").alias("merchant"))
    p = products.where(F.col("category") == category).select(
        "pid", F.col("name").alias("product"), "category"
    )
    return (
        sell.select("mid", "pid", "price")
        .join(m, "mid")
        .join(p, "pid")
        .select("product", "category", "price",
                (F.col("price") * exact_factor(factor)).alias("discounted_price"), "merchant")
    )


def apply_discount(sell, merchants, products, merchant: Column | str, category: str,
                   factor=0.8) -> DataFrame:
    """Every ``sell`` row once; rows of the merchant's listings in the category get
    ``price * factor`` rounded half away from zero to cents. Matching is a
    membership test (semi-join flags), so no row is repeated or dropped."""
    mids = merchants.where(F.col("name") == merchant).select("mid").distinct() \
        .withColumn("__m", F.lit(True))
    pids = products.where(F.col("category") == category).select("pid").distinct() \
        .withColumn("__p", F.lit(True))
    flagged = sell.join(mids, "mid", "left").join(pids, "pid", "left")
    hit = F.coalesce(F.col("__m"), F.lit(False)) & F.coalesce(F.col("__p"), F.lit(False))
    price = F.when(hit, scale_money(F.col("price"), factor)).otherwise(F.col("price"))
    return flagged.select("mid", "pid", price.alias("price"), "quantity_available", "updated_at")


def current_listings(sell: DataFrame) -> DataFrame:
    """Current version of each (mid, pid): the latest ``updated_at``, then the
    largest price, then the largest stock, NULL smallest."""
    return latest_versions(sell, ["mid", "pid"], ["updated_at", "price", "quantity_available"])


def merge_listings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a feed batch into a current-listings table.

    The merge keeps the greatest version per key, which is commutative,
    associative and idempotent: batches may arrive in any order or twice, and an
    older version never replaces a newer one."""
    cols = ["mid", "pid", "price", "quantity_available", "updated_at"]
    both = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return current_listings(both)


def listing_history(sell: DataFrame) -> DataFrame:
    """Per (mid, pid) listing in the feed: how often it was sent (``n_rows``), how
    many different update times and non-NULL prices it had, when it was first
    and last updated, and its current price and stock (the version
    :func:`current_listings` keeps). One hash aggregate, partial per partition."""
    cur = F.max(F.struct("updated_at", "price", "quantity_available")).alias("__cur")
    return (
        sell.groupBy("mid", "pid")
        .agg(_count("n_rows"), F.count_distinct("updated_at").alias("n_versions"),
             F.count_distinct("price").alias("n_prices"), F.min("updated_at").alias("first_updated"),
             F.max("updated_at").alias("last_updated"), cur)
        .select("mid", "pid", "n_rows", "n_versions", "n_prices", "first_updated", "last_updated",
                F.col("__cur.price").alias("current_price"),
                F.col("__cur.quantity_available").alias("current_stock"))
    )


def out_of_stock_current(sell, merchants, products) -> DataFrame:
    """Listings whose current version has no stock, with merchant and product names."""
    cur = current_listings(sell).where(F.col("quantity_available") == 0)
    return (
        cur.select("mid", "pid", "updated_at")
        .join(merchants.select("mid", F.col("name").alias("merchant")), "mid")
        .join(products.select("pid", F.col("name").alias("product")), "pid")
        .select("mid", "pid", "merchant", "product", "updated_at")
    )


def unsold_listings(sell: DataFrame, contain: DataFrame) -> DataFrame:
    """Distinct (mid, pid) listings whose product is on no order line, with the
    number of their sell rows. The ordered product ids are made distinct before
    the anti-join, so partial aggregation shrinks the largest table (and its
    best-selling product) to one row per product and task before any shuffle."""
    return (
        sell.select("mid", "pid")
        .join(contain.select("pid").where(F.col("pid").isNotNull()).distinct(), "pid", "left_anti")
        .groupBy("mid", "pid")
        .agg(_count("n_rows"))
    )


# --- orders and shipping ---------------------------------------------------------


def _shipping_means(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.groupBy("shipping_method").agg(
        exact_mean(F.sum("shipping_cost"), F.count("shipping_cost")).alias("mean")
    )


def cheapest_shipping(shop_orders: DataFrame) -> DataFrame:
    """The one method with the lowest exact mean cost (NULL mean first), ties to
    the smallest method in binary order, NULL first."""
    best = first_row(_shipping_means(shop_orders), F.col("mean").asc_nulls_first(),
                     F.col("shipping_method").asc_nulls_first())
    return best.select("shipping_method", as_double(F.col("mean")).alias("avg_cost"))


def shipping_method_extremes(shop_orders: DataFrame) -> DataFrame:
    """Methods with the lowest or highest exact mean cost, ties kept, NULL means ignored."""
    labelled = label_global_extremes(_shipping_means(shop_orders), "mean", nulls=IGNORE_NULLS)
    return labelled.select("shipping_method", as_double(F.col("mean")).alias("avg_cost"), "extreme")


def orders_without_buyer(shop_orders, place, contain) -> DataFrame:
    """Distinct order ids no placement names, with their number of order lines."""
    unplaced = shop_orders.select("oid").distinct().join(place.select("oid").distinct(), "oid", "left_anti")
    lines = contain.groupBy("oid").agg(_count("n_lines"))
    return unplaced.join(lines, "oid", "left").select(
        "oid", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


def multi_buyer_orders(place: DataFrame) -> DataFrame:
    """Orders with at least two distinct buyers, with their placement row count."""
    return (
        place.groupBy("oid")
        .agg(F.count_distinct("cid").alias("n_buyers"), _count("n_rows"))
        .where(F.col("n_buyers") >= 2)
    )


def late_arrivals(place: DataFrame, days: int = 30) -> DataFrame:
    """Placements received more than ``days`` whole days after midnight of their
    order date. ``datediff`` of the arrival's date and the order date is exactly
    the floor of the elapsed days, for any time of day."""
    d = order_date("order_date")
    late = F.datediff(F.to_date("received_at"), d)
    return (
        place.select("cid", "oid", d.alias("order_date"), "received_at", late.alias("days_late"))
        .where(F.col("order_date").isNotNull() & (F.col("days_late") > days))
    )


# --- purchases --------------------------------------------------------------------


def product_buyer_counts(products, contain, shop_orders, place, buyers) -> DataFrame:
    """Per product name: distinct buyers and joined purchase rows."""
    w = purchase_weights(contain, shop_orders, place, buyers)
    lines = w.join(product_copies(products, "name"), "pid").select(
        F.col("name").alias("product"), "cid", (F.col("n") * F.col("k")).alias("n"))
    if tasks := tasks_for(contain):
        lines = lines.repartition(tasks, "product", "cid")
    return (
        lines.groupBy("product", "cid").agg(F.sum("n").alias("n"))
        .groupBy("product").agg(_count("n_buyers"), F.sum("n").alias("n_lines"))
    )


def approx_buyers_per_product(products, contain, shop_orders, place, buyers,
                              lg_config_k: int = 18) -> DataFrame:
    """Per product name: a HyperLogLog estimate of distinct buyers.

    Uses Spark's DataSketches HLL sketch with ``2**lg_config_k`` buckets
    (relative standard error about ``1.04 / 2**(lg_config_k / 2)``, 0.2 % at the
    default), so every estimate stays far inside 2 % of the exact count. Small
    groups are counted exactly in the sketch's list mode. Sketches merge
    map-side, so the shuffle carries one sketch per name and partition, not one
    row per purchase."""
    pairs = purchase_weights(contain, shop_orders, place, buyers).select("pid", "cid")
    names = products.select("pid", F.col("name").alias("product")).distinct()
    return pairs.join(names, "pid").groupBy("product").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cid", lg_config_k)).cast("double").alias("est_buyers")
    )


def purchase_count_except(products, contain, shop_orders, place, buyers,
                          include: str, exclude: str) -> DataFrame:
    """As the script does it: the (name, purchase count) row of ``include`` minus
    an identical row of ``exclude`` (a set difference of whole rows)."""
    wanted = products.where(F.col("name").isin(include, exclude))
    w = purchase_weights(contain, shop_orders, place, buyers, pids=wanted)
    names = product_copies(wanted, "name")
    counts = (
        w.join(names, "pid")
        .groupBy(F.col("name").alias("product"))
        .agg(F.sum(F.col("n") * F.col("k")).alias("purchase_count"))
    )
    return counts.where(F.col("product") == include).subtract(
        counts.where(F.col("product") == exclude)
    )


def bought_x_not_y(products, contain, shop_orders, place, buyers,
                   contains: str = "SATA", exclude: str = "Router") -> DataFrame:
    """Number of distinct buyers with a purchase whose description contains
    ``contains`` and no purchase of a product named exactly ``exclude``."""
    flags = products.select(
        "pid",
        F.coalesce(F.col("description").contains(contains), F.lit(False)).alias("is_x"),
        (F.col("name") == exclude).alias("is_y"),
    ).where(F.col("is_x") | F.col("is_y"))
    pairs = purchase_weights(contain, shop_orders, place, buyers, pids=flags).select("pid", "cid")
    per_buyer = pairs.join(flags, "pid").groupBy("cid").agg(
        F.max("is_x").alias("x"), F.max("is_y").alias("y")
    )
    return per_buyer.agg(F.count_if(F.col("x") & ~F.col("y")).alias("n_customers"))


def customer_purchases(buyers, place, shop_orders, contain, products, sell,
                       customer: Column | str) -> DataFrame:
    """Every joined row of one named customer's purchases with every listing of
    each product and its price; no distinct, namesakes included."""
    b = buyers.where(F.col("fullname") == customer).select("cid", F.col("fullname").alias("customer"))
    return (
        b.join(place.select("cid", "oid"), "cid")
        .join(shop_orders.select("oid"), "oid")
        .join(contain.select("oid", "pid"), "oid")
        .join(products.select("pid", F.col("name").alias("product")), "pid")
        .join(sell.select("pid", "price"), "pid")
        .select("customer", "product", "price")
    )


# --- attributed sales ----------------------------------------------------------------


def merchant_year_totals(merchants, sell, contain, shop_orders, place) -> DataFrame:
    """Per (merchant name, sales_year): ``revenue`` = exact sum of non-NULL prices,
    ``value_total`` = exact sum of price * stock, ``value_n`` = rows where both
    are non-NULL, over the joined sales rows."""
    w = line_weights(contain, shop_orders, place, "sales_year")
    n = F.col("n")
    price, qty = F.col("price"), F.col("quantity_available")
    both = price.isNotNull() & qty.isNotNull()
    per_mid = (
        sell.select("mid", "pid", "price", "quantity_available")
        .join(w, "pid")
        .groupBy("mid", "sales_year")
        .agg(
            F.sum(price * n).alias("revenue"),
            F.sum(price * qty * n).alias("value_total"),
            F.sum(F.when(both, n).otherwise(0)).alias("value_n"),
        )
    )
    return by_merchant_name(per_mid, merchants, ["sales_year"], ["revenue", "value_total", "value_n"])


def annual_value(totals: DataFrame) -> DataFrame:
    """As the script does it: exact mean of price * stock per merchant and year."""
    return totals.select(
        "merchant", "sales_year",
        exact_mean(F.col("value_total"), F.col("value_n"), VALUE_SUM).alias("mean"),
    )


def annual_revenue(totals: DataFrame) -> DataFrame:
    """Total attributed sales per merchant name and order year."""
    return totals.select("merchant", "sales_year", F.col("revenue").cast("decimal(22,2)").alias("revenue"))


def top_annual_value(totals: DataFrame) -> DataFrame:
    """The single merchant-year with the largest exact mean of price * stock;
    ties to the smallest merchant, then the smallest year, NULL year last."""
    best = first_row(annual_value(totals).where(F.col("mean").isNotNull()),
                     F.col("mean").desc(), F.col("merchant").asc(),
                     F.col("sales_year").asc_nulls_last())
    return best.select("merchant", "sales_year", as_double(F.col("mean")).alias("avg_value"))


def top_annual_revenue(totals: DataFrame) -> DataFrame:
    """The single merchant-year with the largest attributed revenue."""
    return first_row(annual_revenue(totals).where(F.col("revenue").isNotNull()),
                     F.col("revenue").desc(), F.col("merchant").asc(),
                     F.col("sales_year").asc_nulls_last())


def best_category(merchants, sell, products, contain, shop_orders, place) -> DataFrame:
    """Per merchant name, every category whose attributed revenue equals the
    merchant's largest non-NULL revenue; NULL category is a group."""
    w = line_weights(contain, shop_orders, place, None)
    cats = product_copies(products, "category")
    per_mid = (
        sell.select("mid", "pid", "price")
        .join(w, "pid")
        .join(cats, "pid")
        .groupBy("mid", "category")
        .agg(F.sum(F.col("price") * F.col("n") * F.col("k")).alias("revenue"))
    )
    rev = by_merchant_name(per_mid, merchants, ["category"], ["revenue"]).select(
        "merchant", "category", F.col("revenue").cast("decimal(22,2)").alias("revenue"))
    return keep_group_extremes(rev, ["merchant"], "revenue", highest=True, lowest=False,
                               nulls=IGNORE_NULLS).select("merchant", "category", "revenue")


def sales_fact(merchants, sell, contain, shop_orders, place) -> DataFrame:
    """Every joined sales row (no distinct): an order line once per listing of its
    product and per placement of its order."""
    orders = shop_orders.select("oid")
    placed = place.select("oid", "cid", order_date("order_date").alias("order_date"))
    lines = contain.select("oid", "pid").where(F.col("pid").isNotNull())
    return (
        lines.join(orders, "oid")
        .join(placed, "oid")
        .join(listings(sell, merchants), "pid")
        .select("mid", "merchant", "pid", "oid", "cid", "order_date",
                F.year("order_date").alias("sales_year"), "price", "quantity_available")
    )


def top_product_sellers(products, contain, shop_orders, sell, merchants) -> DataFrame:
    """As the script does it: products (pid, category) whose order-line count is
    ``>= ALL`` counts, then every listing of them with the merchant's name."""
    per_pid = order_lines(contain).join(order_rows(shop_orders), "oid").groupBy("pid").agg(
        F.sum("c_o").alias("n")
    )
    counts = per_pid.join(product_copies(products, "category"), "pid").groupBy("pid", "category").agg(
        F.sum(F.col("n") * F.col("k")).alias("num_orders")
    )
    top = keep_all_ge(counts, "num_orders")
    return (
        top.join(sell.select("mid", "pid"), "pid")
        .join(merchants.select("mid", F.col("name").alias("merchant")), "mid")
        .orderBy(F.desc("num_orders"))
        .select("merchant", "category")
    )


def merchant_customer_totals(merchants, sell, products, contain, shop_orders, place,
                             buyers) -> DataFrame:
    """Per (merchant name, buyer fullname) over the seven-table join: ``spent`` =
    exact sum of prices, ``value`` = exact sum of price * stock, ``n_lines``.

    Buyers are named on their placements, by far the fewest rows, so every row that the join
    with the listings makes is shuffled once. Large tables are spread by the number of these
    rows, and a best-selling product over several tasks."""
    tasks = tasks_for(contain, place)
    lines = order_lines(contain, tasks).join(named_placements(shop_orders, place, buyers, tasks), "oid")
    listed = sell.select("mid", "pid", "price", "quantity_available").join(
        product_copies(products).select("pid", "k"), "pid")
    on, made = ["pid"], None
    if tasks:
        on, made = ["pid", "part"], tasks_for(contain, times=listings_per_product(sell))
        hot, parts = F.broadcast(hot_products(contain, sell)), F.coalesce("parts", F.lit(1))
        lines = lines.join(hot, "pid", "left").withColumn("part", F.pmod(F.xxhash64("oid"), parts).cast("int"))
        listed = listed.join(hot, "pid", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        lines = lines.select(*on, "customer", "w").repartition(tasks, *on)
        listed = listed.drop("parts").repartition(tasks, *on)
    price, qty, n = F.col("price"), F.col("quantity_available"), F.col("w") * F.col("k")
    rows = listed.join(lines, on).select(
        "mid", "customer", (price * n).alias("spent"), (price * qty * n).alias("value"), n.alias("n_lines"))
    return by_merchant_name(rows, merchants, ["customer"], ["spent", "value", "n_lines"], made)


def merchant_state_revenue(merchants, sell, contain, shop_orders, place, buyers) -> DataFrame:
    """Per (merchant name, buyer state): attributed revenue (exact sum of listing
    prices over the joined rows with a known buyer) and the joined rows. Kept
    per merchant, because attributed totals must not be added across merchants."""
    w = line_weights(contain, shop_orders, place, "cid")
    per_state = (
        w.join(buyers.select("cid", "state"), "cid")
        .groupBy("pid", "state")
        .agg(F.sum("n").alias("n"))
    )
    n = F.col("n")
    per_mid = (
        sell.select("mid", "pid", "price")
        .join(per_state, "pid")
        .groupBy("mid", "state")
        .agg(F.sum(F.col("price") * n).alias("revenue"), F.sum(n).alias("n_lines"))
    )
    return by_merchant_name(per_mid, merchants, ["state"], ["revenue", "n_lines"]).select(
        "merchant", "state", F.col("revenue").cast("decimal(22,2)").alias("revenue"), "n_lines")


def merchant_customer_spend(totals: DataFrame) -> DataFrame:
    return totals.select("merchant", "customer",
                         F.col("spent").cast("decimal(22,2)").alias("total_spent"),
                         F.col("n_lines").cast("bigint").alias("n_lines"))


def few_merchants(merchants: DataFrame) -> bool:
    """Whether one figure per merchant fits into every task."""
    return merchants.count() <= ROWS_PER_TASK


def spend_extremes(totals: DataFrame, few_groups: bool = False) -> DataFrame:
    """As the script does it: per merchant, customers whose *formatted* total of
    price * stock is the largest or smallest string (so '9,000.00' beats
    '10,000.00'); a NULL text in a merchant's group empties both sides. Sorted by both names."""
    texts = totals.select("merchant", "customer", format_money(F.col("value")).alias("total_text"))
    kept = keep_group_extremes(texts, ["merchant"], "total_text", nulls=SQL_ALL,
                               few_groups=few_groups).select("merchant", "customer", "total_text")
    # A sort reads its rows twice. Shuffled first, they needn't be worked out twice.
    return kept.repartition("customer", "merchant").orderBy("merchant", "customer")


def top_bottom_spenders(totals: DataFrame, few_groups: bool = False) -> DataFrame:
    """Per merchant, customers with the largest or smallest total spend, as numbers."""
    spent = merchant_customer_spend(totals).where(F.col("total_spent").isNotNull()).drop("n_lines")
    return keep_group_extremes(spent, ["merchant"], "total_spent", nulls=IGNORE_NULLS,
                               few_groups=few_groups).select(
        "merchant", "customer", "total_spent"
    )


def top_products_by_lines(contain: DataFrame, k: int = 10) -> DataFrame:
    """Products on the most order lines: every pid whose line count reaches the
    k-th largest count, ties kept."""
    counts = contain.where(F.col("pid").isNotNull()).groupBy("pid").agg(_count("n_lines"))
    return top_k_with_ties(counts, "n_lines", k)


def approx_top_products(contain: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: products on at least ``share`` of all order lines (NULL pid
    excluded). The counts are exact, since counting is cheaper than a sketch."""
    counts = contain.where(F.col("pid").isNotNull()).groupBy("pid").agg(_count("est_lines"))
    total = contain.select(F.count("pid")).scalar()
    return counts.where(F.col("est_lines") >= total * share)


# --- default parameters ---------------------------------------------------------------


def first_merchant_name(merchants: DataFrame) -> Column:
    """Name of the merchant with the smallest id, as a scalar subquery: the
    default merchant when a question names none, so it always exists."""
    return merchants.orderBy("mid").limit(1).select("name").scalar()


def first_buyer_name(buyers: DataFrame) -> Column:
    """Full name of the buyer with the smallest id, as a scalar subquery."""
    return buyers.orderBy("cid").limit(1).select("fullname").scalar()


# --- jobs over a folder of tables ------------------------------------------------------


def _t(spark, root, *names):
    return read_tables(spark, root, names)


def market_out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    """Listings with no stock left, with merchant and product names."""
    t = _t(spark, root, "merchants", "sell", "products")
    return out_of_stock(t["merchants"], t["sell"], t["products"])


def market_unlisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Name and description pairs that no merchant lists."""
    t = _t(spark, root, "products", "sell")
    return unlisted_products(t["products"], t["sell"])


def market_purchase_count_except(spark: SparkSession, root: str, include: str = "Super Drive",
                                 exclude: str = "Routers") -> DataFrame:
    """One product name's purchase-count row minus another's (the script's set difference)."""
    t = _t(spark, root, "products", "contain", "shop_orders", "place", "buyers")
    return purchase_count_except(t["products"], t["contain"], t["shop_orders"], t["place"],
                                 t["buyers"], include, exclude)


def market_bought_x_not_y(spark: SparkSession, root: str, contains: str = "SATA",
                          exclude: str = "Router") -> DataFrame:
    """Buyers of a product described with one text who never bought a product of another name."""
    t = _t(spark, root, "products", "contain", "shop_orders", "place", "buyers")
    return bought_x_not_y(t["products"], t["contain"], t["shop_orders"], t["place"], t["buyers"],
                          contains, exclude)


def market_discounted_prices(spark: SparkSession, root: str, merchant: str | None = None,
                             category: str = "Networking", factor=0.8) -> DataFrame:
    """``merchant`` defaults to the name of the lowest-numbered merchant."""
    t = _t(spark, root, "products", "sell", "merchants")
    m = merchant if merchant is not None else first_merchant_name(t["merchants"])
    return discounted_prices(t["products"], t["sell"], t["merchants"], m, category, factor)


def market_customer_purchases(spark: SparkSession, root: str, customer: str | None = None) -> DataFrame:
    """``customer`` defaults to the full name of the lowest-numbered buyer."""
    t = _t(spark, root, "buyers", "place", "shop_orders", "contain", "products", "sell")
    c = customer if customer is not None else first_buyer_name(t["buyers"])
    return customer_purchases(t["buyers"], t["place"], t["shop_orders"], t["contain"],
                              t["products"], t["sell"], c)


def _year_totals(spark, root):
    t = _t(spark, root, "merchants", "sell", "contain", "shop_orders", "place")
    return merchant_year_totals(t["merchants"], t["sell"], t["contain"], t["shop_orders"], t["place"])


def market_annual_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean of listed price times stock per merchant and order year (the script's measure)."""
    v = annual_value(_year_totals(spark, root))
    return v.select("merchant", "sales_year", as_double(F.col("mean")).alias("avg_value")) \
        .orderBy("merchant", "sales_year")


def market_annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Attributed revenue per merchant name and order year."""
    return annual_revenue(_year_totals(spark, root))


def market_top_annual_value(spark: SparkSession, root: str) -> DataFrame:
    """The single merchant-year with the largest mean of price times stock."""
    return top_annual_value(_year_totals(spark, root))


def market_top_annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The single merchant-year with the largest attributed revenue."""
    return top_annual_revenue(_year_totals(spark, root))


def market_cheapest_shipping(spark: SparkSession, root: str) -> DataFrame:
    """The one shipping method with the lowest mean cost."""
    return cheapest_shipping(read_table(spark, root, "shop_orders"))


def market_shipping_method_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Shipping methods with the lowest or highest mean cost, ties kept."""
    return shipping_method_extremes(read_table(spark, root, "shop_orders"))


def market_top_product_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Merchants listing the most-ordered product or products, with its category."""
    t = _t(spark, root, "products", "contain", "shop_orders", "sell", "merchants")
    return top_product_sellers(t["products"], t["contain"], t["shop_orders"], t["sell"], t["merchants"])


def market_best_category(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's categories with the largest attributed revenue, ties kept."""
    t = _t(spark, root, "merchants", "sell", "products", "contain", "shop_orders", "place")
    return best_category(t["merchants"], t["sell"], t["products"], t["contain"], t["shop_orders"],
                         t["place"])


def _customer_totals(spark, root):
    t = _t(spark, root, "merchants", "sell", "products", "contain", "shop_orders", "place", "buyers")
    return merchant_customer_totals(t["merchants"], t["sell"], t["products"], t["contain"],
                                    t["shop_orders"], t["place"], t["buyers"])


def market_merchant_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Attributed spend and order-line rows of every customer name with every merchant name."""
    return merchant_customer_spend(_customer_totals(spark, root))


def market_merchant_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's attributed revenue and rows per buyer state."""
    t = _t(spark, root, "merchants", "sell", "contain", "shop_orders", "place", "buyers")
    return merchant_state_revenue(t["merchants"], t["sell"], t["contain"], t["shop_orders"], t["place"],
                                  t["buyers"])


def market_spend_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, customers whose formatted total of price times stock is the largest or smallest text."""
    return spend_extremes(_customer_totals(spark, root), few_merchants(read_table(spark, root, "merchants")))


def market_top_bottom_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, the customers who spent the most and the least, ties kept."""
    return top_bottom_spenders(_customer_totals(spark, root), few_merchants(read_table(spark, root, "merchants")))


def market_unsold_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose product is on no order line."""
    t = _t(spark, root, "sell", "contain")
    return unsold_listings(t["sell"], t["contain"])


def market_orders_without_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Orders no placement names, with their order-line counts."""
    t = _t(spark, root, "shop_orders", "place", "contain")
    return orders_without_buyer(t["shop_orders"], t["place"], t["contain"])


def market_multi_buyer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed by two or more different buyers."""
    return multi_buyer_orders(read_table(spark, root, "place"))


def market_product_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Different buyers and purchase rows per product name."""
    t = _t(spark, root, "products", "contain", "shop_orders", "place", "buyers")
    return product_buyer_counts(t["products"], t["contain"], t["shop_orders"], t["place"], t["buyers"])


def market_approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated different buyers per product name (HyperLogLog sketch)."""
    t = _t(spark, root, "products", "contain", "shop_orders", "place", "buyers")
    return approx_buyers_per_product(t["products"], t["contain"], t["shop_orders"], t["place"],
                                     t["buyers"])


def market_top_products_by_lines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products on the most order lines: the k largest counts, ties kept."""
    return top_products_by_lines(read_table(spark, root, "contain"), k)


def market_approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products on at least a given share of order lines, with estimated counts."""
    return approx_top_products(read_table(spark, root, "contain"), share)


def sell_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: feed rows, versions, prices, first and last update, current price and stock."""
    return listing_history(read_table(spark, root, "sell"))


def market_out_of_stock_current(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose current version has no stock."""
    t = _t(spark, root, "sell", "merchants", "products")
    return out_of_stock_current(t["sell"], t["merchants"], t["products"])


def place_late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Placements received more than a number of days after their order date."""
    return late_arrivals(read_table(spark, root, "place"), days)


def market_sales_fact_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the attributed sales rows partitioned by ``sales_year`` and return the written table.

    The writer needs no repartition by year: each task writes its own file per
    year it holds, so a large year never funnels through one task."""
    out_dir = out_dir or new_run_dir(spark, "market_sales_fact_build")
    t = _t(spark, root, "merchants", "sell", "contain", "shop_orders", "place")
    fact = sales_fact(t["merchants"], t["sell"], t["contain"], t["shop_orders"], t["place"])
    fact.write.partitionBy("sales_year").parquet(f"{out_dir}/sales")
    cols = ["mid", "merchant", "pid", "oid", "cid", "order_date", "sales_year", "price",
            "quantity_available"]
    # With the schema given, a table without rows (and so without files) reads as empty.
    return spark.read.schema(fact.schema).parquet(f"{out_dir}/sales").select(*cols)


def upsert_listings(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Merge a feed batch into the current-listings table at ``table_dir`` and
    write the result as its next version; returns that version's path.

    Reading the latest committed version and keeping the greatest version per
    key makes the upsert idempotent and order-free: applying a batch twice, or
    batches in any order, gives the same table."""
    return write_next_version(spark, merge_listings(read_latest(spark, table_dir), batch), table_dir)


def market_discount_apply(spark: SparkSession, root: str, merchant: str | None = None,
                          category: str = "Networking", factor=0.8,
                          out_dir: str | None = None) -> DataFrame:
    """Write the discounted listing table as the next version of ``out_dir/sell``
    and return it. It always starts from the given listings, so a second run
    doesn't discount twice. ``merchant`` defaults to the name of the
    lowest-numbered merchant."""
    out_dir = out_dir or new_run_dir(spark, "market_discount_apply")
    t = _t(spark, root, "sell", "merchants", "products")
    m = merchant if merchant is not None else first_merchant_name(t["merchants"])
    table_dir = f"{out_dir}/sell"
    path = write_next_version(spark, apply_discount(t["sell"], t["merchants"], t["products"], m, category,
                                                    factor), table_dir)
    return spark.read.parquet(path)


def sell_current_listing_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the whole listing feed into the current-listings table under
    ``out_dir`` (empty for a fresh run) and return the new version."""
    out_dir = out_dir or new_run_dir(spark, "sell_current_listing_merge")
    path = upsert_listings(spark, f"{out_dir}/current_listings", read_table(spark, root, "sell"))
    return spark.read.parquet(path)
