"""Market data rules, their audits and the validating load.

The market script declares nineteen rules: four primary keys, six foreign
keys, three value lists and six inclusive bounds. The load adds a twentieth:
order dates must be real ``yyyy-MM-dd`` dates. Here they are data
(:data:`MARKET_RULES`) evaluated by :mod:`tablewise.operators.audit`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tablewise.functions.dates import order_date
from tablewise.operators import audit as au
from tablewise.sources.schemas import MARKET_TABLES, ORDER_DATE_FORMAT, SALE_DATE_FORMAT, SCHEMAS
from tablewise.sources.tables import read_tables
from tablewise.workspace import new_run_dir, run_concurrently

# Allowed values, as the market script declares them.
PRODUCT_NAMES = ("Desktop", "Ethernet Adapter", "Hard Drive", "Laptop", "Monitor",
                 "Network Card", "Printer", "Router", "Super Drive")
PRODUCT_CATEGORIES = ("Computer", "Networking", "Peripheral")
SHIPPING_METHODS = ("FedEx", "UPS", "USPS")

PRIMARY_KEYS = (
    au.primary_key("merchants", "mid"),
    au.primary_key("products", "pid"),
    au.primary_key("shop_orders", "oid"),
    au.primary_key("buyers", "cid"),
)

FOREIGN_KEYS = (
    au.foreign_key("contain", "oid", "shop_orders"),
    au.foreign_key("contain", "pid", "products"),
    au.foreign_key("sell", "mid", "merchants"),
    au.foreign_key("sell", "pid", "products"),
    au.foreign_key("place", "cid", "buyers"),
    au.foreign_key("place", "oid", "shop_orders"),
)

DOMAINS = (
    au.domain("products", "name", PRODUCT_NAMES),
    au.domain("products", "category", PRODUCT_CATEGORIES),
    au.domain("shop_orders", "shipping_method", SHIPPING_METHODS),
)

# Inclusive bounds, as the market script declares them.
RANGES = (
    au.at_least("shop_orders", "shipping_cost", Decimal("0")),
    au.at_most("shop_orders", "shipping_cost", Decimal("500")),
    au.at_least("sell", "price", Decimal("0")),
    au.at_most("sell", "price", Decimal("100000")),
    au.at_least("sell", "quantity_available", 0),
    au.at_most("sell", "quantity_available", 1000),
)

DATES = (au.valid_date("place", "order_date", ORDER_DATE_FORMAT),)

MARKET_RULES = PRIMARY_KEYS + FOREIGN_KEYS + DOMAINS + RANGES + DATES


def primary_key_audit(tables) -> DataFrame:
    """Per keyed table: duplicated key values and the NULL key, with row counts."""
    parts = [
        au.duplicate_keys(tables[r.table], r.column).select(
            F.lit(r.table).alias("table_name"), F.col(r.column).alias("key_value"), "n_rows")
        for r in PRIMARY_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(tables) -> DataFrame:
    """Per reference rule (named ``child.column``): distinct orphan values and
    the number of child rows carrying each."""
    parts = [
        au.orphans(tables[r.table], r.column, tables[r.parent], r.parent_column)
        .groupBy(F.col(r.column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(f"{r.table}.{r.column}").alias("rule"), "key_value", "n_rows")
        for r in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_audit(tables) -> DataFrame:
    """Per value-list rule (named ``table.column``): distinct values outside the
    list, compared exactly, with their row counts."""
    parts = [au.value_violations(tables[r.table], r, f"{r.table}.{r.column}") for r in DOMAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_audit(tables) -> DataFrame:
    """Six rows, one per bound (``'sell.price max'``): rows strictly beyond it."""
    counts = au.violation_counts(tables, RANGES)
    return counts.select(
        F.concat_ws(" ", F.concat_ws(".", "table_name", "column_name"), "rule").alias("rule"),
        "violations",
    )


def date_text_audit(place: DataFrame, serves: DataFrame) -> DataFrame:
    """Distinct date texts that are not real dates in their table's format."""
    p = au.value_violations(place, au.valid_date("place", "order_date", ORDER_DATE_FORMAT))
    s = au.value_violations(serves, au.valid_date("serves", "date_sold", SALE_DATE_FORMAT))
    return (
        p.withColumn("table_name", F.lit("place"))
        .unionByName(s.withColumn("table_name", F.lit("serves")))
        .select("table_name", "value", "n_rows")
    )


# Text columns the clean tables store typed, with their parser.
TYPED_IN_CLEAN = {("place", "order_date"): order_date}


def _checked_path(out_dir: str, table: str) -> str:
    return f"{out_dir}/checked/{table}"


def _validate_table(spark: SparkSession, name: str, df: DataFrame, rs, tables, out_dir: str) -> None:
    """Flag one table's rows and write them once, partitioned by ``outcome``:
    rows breaking no rule as ``clean``, and each broken (row, rule) pair as a
    ``quarantine`` row. The flagging joins run once; nothing is read back."""
    cols = df.columns
    flagged = au.flag_rows(df, rs, tables)
    broken = F.filter(
        F.array(*[
            F.when(F.col(au.flag_column(r)), F.struct(F.lit(r.column).alias("column_name"),
                                                      F.lit(r.kind).alias("rule")))
            for r in rs
        ]) if rs else F.array().cast("array<struct<column_name:string,rule:string>>"),
        lambda b: b.isNotNull(),
    )
    typed = [parse(F.col(c)).alias(f"{c}__typed") for (t, c), parse in TYPED_IN_CLEAN.items() if t == name]
    b = F.col("b")
    checked = flagged.select(*cols, *typed, F.explode_outer(broken).alias("b")).select(
        *cols, *[f"{c}__typed" for (t, c) in TYPED_IN_CLEAN if t == name],
        b["column_name"].alias("column_name"), b["rule"].alias("rule"),
        F.when(b.isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    checked.write.partitionBy("outcome").parquet(_checked_path(out_dir, name))


def _checked(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    fields = list(schema.fields)
    fields += [StructField(f"{c}__typed", DateType(), True) for (t, c) in TYPED_IN_CLEAN if t == table]
    fields += [StructField("column_name", StringType(), True), StructField("rule", StringType(), True),
               StructField("outcome", StringType(), True)]
    return spark.read.schema(StructType(fields)).parquet(_checked_path(out_dir, table))


def clean_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` that break no rule, as written by :func:`load_validate`
    (``place.order_date`` as a date)."""
    typed = {c for (t, c) in TYPED_IN_CLEAN if t == table}
    return _checked(spark, out_dir, table).where(F.col("outcome") == "clean").select(
        *[F.col(f"{c}__typed").alias(c) if c in typed else F.col(c) for c in SCHEMAS[table].names])


def quarantine_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Each (row, broken rule) pair of ``table``, with the row as loaded."""
    return _checked(spark, out_dir, table).where(F.col("outcome") == "quarantine").select(
        F.lit(table).alias("table_name"), "column_name", "rule", *SCHEMAS[table].names)


def load_validate(spark: SparkSession, tables, out_dir: str, rules=MARKET_RULES) -> DataFrame:
    """Validate the raw tables against ``rules`` and write, under ``out_dir``:

    * ``checked/<table>`` -- each table written once, partitioned by outcome:
      ``clean`` rows break no rule (read them with :func:`clean_table`;
      ``place.order_date`` is stored typed) and ``quarantine`` rows are each
      violating row with its table and rule, a row breaking two rules appearing
      twice (read them with :func:`quarantine_table`);
    * ``report`` -- one row per rule: table_name, column_name, rule, violations,
      counted from the quarantine partitions only.

    Each table is scanned once, and the tables are validated as concurrent
    Spark jobs. Returns the written report.
    """
    by_table: dict[str, list[au.Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    run_concurrently([
        (lambda name=name, df=df: _validate_table(spark, name, df, by_table.get(name, []), tables, out_dir))
        for name, df in tables.items()
    ])
    report = None
    for name, rs in by_table.items():
        if name not in tables:
            continue
        q = quarantine_table(spark, out_dir, name)
        counts = q.agg(*[F.count_if((F.col("column_name") == r.column) & (F.col("rule") == r.kind)).alias(f"v{i}")
                         for i, r in enumerate(rs)]).select(F.explode(F.array(*[
                             F.struct(F.lit(name).alias("table_name"), F.lit(r.column).alias("column_name"),
                                      F.lit(r.kind).alias("rule"), F.col(f"v{i}").cast("bigint").alias("violations"))
                             for i, r in enumerate(rs)])).alias("s")).select("s.*")
        report = counts if report is None else report.unionByName(counts)
    report.write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# --- jobs over a folder of tables -------------------------------------------------


def market_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated or NULL keys of the keyed market tables."""
    return primary_key_audit(read_tables(spark, root, ("merchants", "products", "shop_orders", "buyers")))


def market_foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Child ids of the market tables that name no parent row."""
    return foreign_key_audit(read_tables(spark, root, (
        "contain", "sell", "place", "shop_orders", "products", "merchants", "buyers")))


def market_domain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Text values outside the market's allowed value lists."""
    return domain_audit(read_tables(spark, root, ("products", "shop_orders")))


def market_range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond each inclusive bound of the market's numbers."""
    return range_audit(read_tables(spark, root, ("shop_orders", "sell")))


def market_date_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Date texts of placements and sales that are not real dates in their format."""
    t = read_tables(spark, root, ("place", "serves"))
    return date_text_audit(t["place"], t["serves"])


def market_load_validate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven market tables, check the twenty rules, write report, quarantine and clean tables."""
    out_dir = out_dir or new_run_dir(spark, "market_load_validate")
    return load_validate(spark, read_tables(spark, root, MARKET_TABLES), out_dir)


# --- reference SQL (DuckDB dialect) -------------------------------------------------

PRIMARY_KEY_AUDIT_SQL = """
select 'merchants' as table_name, mid as key_value, count(*) as n_rows from merchants
group by mid having count(*) > 1 or mid is null
union all
select 'products', pid, count(*) from products group by pid having count(*) > 1 or pid is null
union all
select 'shop_orders', oid, count(*) from shop_orders group by oid having count(*) > 1 or oid is null
union all
select 'buyers', cid, count(*) from buyers group by cid having count(*) > 1 or cid is null
"""

FOREIGN_KEY_AUDIT_SQL = """
select 'contain.oid' as rule, oid as key_value, count(*) as n_rows from contain
where oid is not null and oid not in (select oid from shop_orders where oid is not null) group by oid
union all
select 'place.oid', oid, count(*) from place
where oid is not null and oid not in (select oid from shop_orders where oid is not null) group by oid
union all
select 'contain.pid', pid, count(*) from contain
where pid is not null and pid not in (select pid from products where pid is not null) group by pid
union all
select 'sell.pid', pid, count(*) from sell
where pid is not null and pid not in (select pid from products where pid is not null) group by pid
union all
select 'sell.mid', mid, count(*) from sell
where mid is not null and mid not in (select mid from merchants where mid is not null) group by mid
union all
select 'place.cid', cid, count(*) from place
where cid is not null and cid not in (select cid from buyers where cid is not null) group by cid
"""

DOMAIN_AUDIT_SQL = """
select 'products.name' as rule, name as value, count(*) as n_rows from products
where name not in ('Desktop', 'Ethernet Adapter', 'Hard Drive', 'Laptop', 'Monitor',
                   'Network Card', 'Printer', 'Router', 'Super Drive')
group by name
union all
select 'products.category', category, count(*) from products
where category not in ('Computer', 'Networking', 'Peripheral') group by category
union all
select 'shop_orders.shipping_method', shipping_method, count(*) from shop_orders
where shipping_method not in ('FedEx', 'UPS', 'USPS') group by shipping_method
"""

RANGE_AUDIT_SQL = """
select 'shop_orders.shipping_cost min' as rule, count(*) filter (where shipping_cost < 0) as violations
from shop_orders
union all select 'shop_orders.shipping_cost max', count(*) filter (where shipping_cost > 500) from shop_orders
union all select 'sell.price min', count(*) filter (where price < 0) from sell
union all select 'sell.price max', count(*) filter (where price > 100000) from sell
union all select 'sell.quantity_available min', count(*) filter (where quantity_available < 0) from sell
union all select 'sell.quantity_available max', count(*) filter (where quantity_available > 1000) from sell
"""

DATE_TEXT_AUDIT_SQL = """
select 'place' as table_name, order_date as value, count(*) as n_rows from place
where order_date is not null
  and not (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and order_date not like '0000%'
           and try_strptime(order_date, '%Y-%m-%d') is not null)
group by order_date
union all
select 'serves', date_sold, count(*) from serves
where date_sold is not null
  and not (regexp_full_match(date_sold, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           and not regexp_full_match(date_sold, '.*/0000')
           and try_strptime(date_sold, '%m/%d/%Y') is not null)
group by date_sold
"""

LOAD_VALIDATE_SQL = """
select 'merchants' as table_name, 'mid' as column_name, 'primary_key' as rule,
       count(*) filter (where mid is null or mid in (select mid from merchants group by mid having count(*) > 1))
       as violations from merchants
union all select 'products', 'pid', 'primary_key',
       count(*) filter (where pid is null or pid in (select pid from products group by pid having count(*) > 1))
       from products
union all select 'shop_orders', 'oid', 'primary_key',
       count(*) filter (where oid is null or oid in (select oid from shop_orders group by oid having count(*) > 1))
       from shop_orders
union all select 'buyers', 'cid', 'primary_key',
       count(*) filter (where cid is null or cid in (select cid from buyers group by cid having count(*) > 1))
       from buyers
union all select 'contain', 'oid', 'foreign_key',
       count(*) filter (where oid is not null and oid not in (select oid from shop_orders where oid is not null))
       from contain
union all select 'contain', 'pid', 'foreign_key',
       count(*) filter (where pid is not null and pid not in (select pid from products where pid is not null))
       from contain
union all select 'sell', 'mid', 'foreign_key',
       count(*) filter (where mid is not null and mid not in (select mid from merchants where mid is not null))
       from sell
union all select 'sell', 'pid', 'foreign_key',
       count(*) filter (where pid is not null and pid not in (select pid from products where pid is not null))
       from sell
union all select 'place', 'cid', 'foreign_key',
       count(*) filter (where cid is not null and cid not in (select cid from buyers where cid is not null))
       from place
union all select 'place', 'oid', 'foreign_key',
       count(*) filter (where oid is not null and oid not in (select oid from shop_orders where oid is not null))
       from place
union all select 'products', 'name', 'domain',
       count(*) filter (where name not in ('Desktop', 'Ethernet Adapter', 'Hard Drive', 'Laptop', 'Monitor',
                                           'Network Card', 'Printer', 'Router', 'Super Drive'))
       from products
union all select 'products', 'category', 'domain',
       count(*) filter (where category not in ('Computer', 'Networking', 'Peripheral')) from products
union all select 'shop_orders', 'shipping_method', 'domain',
       count(*) filter (where shipping_method not in ('FedEx', 'UPS', 'USPS')) from shop_orders
union all select 'shop_orders', 'shipping_cost', 'min', count(*) filter (where shipping_cost < 0) from shop_orders
union all select 'shop_orders', 'shipping_cost', 'max', count(*) filter (where shipping_cost > 500) from shop_orders
union all select 'sell', 'price', 'min', count(*) filter (where price < 0) from sell
union all select 'sell', 'price', 'max', count(*) filter (where price > 100000) from sell
union all select 'sell', 'quantity_available', 'min', count(*) filter (where quantity_available < 0) from sell
union all select 'sell', 'quantity_available', 'max', count(*) filter (where quantity_available > 1000) from sell
union all select 'place', 'order_date', 'date',
       count(*) filter (where order_date is not null
           and not (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and order_date not like '0000%'
                    and try_strptime(order_date, '%Y-%m-%d') is not null))
       from place
"""
