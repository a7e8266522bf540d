"""Declared schemas of every table the library reads.

Schemas are always declared, never inferred: money is ``decimal(12,2)`` so sums
and ties are exact, identifiers are ``bigint`` and arrival times are
``timestamp_ntz``. Dates arrive as text in the source format and are parsed by
:mod:`tablewise.functions.dates`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ID = LongType()
TEXT = StringType()
INT = IntegerType()
TS = TimestampNTZType()

# Dining schema.
RESTAURANTS = _schema(("restID", ID), ("name", TEXT), ("location", TEXT))
FOODS = _schema(("foodID", ID), ("name", TEXT), ("type", TEXT), ("price", MONEY))
SERVES = _schema(("restID", ID), ("foodID", ID), ("date_sold", TEXT), ("logged_at", TS))
CHEFS = _schema(("chefID", ID), ("name", TEXT), ("specialty", TEXT))
WORKS = _schema(("chefID", ID), ("restID", ID))

# Market schema.
MERCHANTS = _schema(("mid", ID), ("name", TEXT), ("city", TEXT), ("state", TEXT))
PRODUCTS = _schema(("pid", ID), ("name", TEXT), ("category", TEXT), ("description", TEXT))
SELL = _schema(
    ("mid", ID),
    ("pid", ID),
    ("price", MONEY),
    ("quantity_available", INT),
    ("updated_at", TS),
)
BUYERS = _schema(("cid", ID), ("fullname", TEXT), ("city", TEXT), ("state", TEXT))
SHOP_ORDERS = _schema(("oid", ID), ("shipping_method", TEXT), ("shipping_cost", MONEY))
CONTAIN = _schema(("oid", ID), ("pid", ID))
PLACE = _schema(("cid", ID), ("oid", ID), ("order_date", TEXT), ("received_at", TS))

# Film rental schema (columns the film questions and rules use; rentals carry their dates).
ACTOR = _schema(("actor_id", ID), ("first_name", TEXT), ("last_name", TEXT))
CATEGORY = _schema(("category_id", ID), ("name", TEXT))
FILM_CATEGORY = _schema(("film_id", ID), ("category_id", ID))
LANGUAGE = _schema(("language_id", ID), ("name", TEXT))
COUNTRY = _schema(("country_id", ID), ("country", TEXT))
CITY = _schema(("city_id", ID), ("city", TEXT), ("country_id", ID))
ADDRESS = _schema(("address_id", ID), ("city_id", ID))
STORE = _schema(("store_id", ID), ("address_id", ID))
STAFF = _schema(
    ("staff_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("address_id", ID), ("email", TEXT),
    ("store_id", ID), ("active", INT), ("username", TEXT), ("password", TEXT),
)
FILM = _schema(
    ("film_id", ID), ("title", TEXT), ("language_id", ID), ("rental_duration", INT),
    ("rental_rate", MONEY), ("length", INT), ("replacement_cost", MONEY), ("rating", TEXT),
    ("special_features", TEXT),
)
FILM_ACTOR = _schema(("actor_id", ID), ("film_id", ID))
INVENTORY = _schema(("inventory_id", ID), ("film_id", ID), ("store_id", ID))
CUSTOMER_FILM = _schema(
    ("customer_id", ID), ("store_id", ID), ("address_id", ID), ("first_name", TEXT),
    ("last_name", TEXT), ("active", INT),
)
RENTAL = _schema(
    ("rental_id", ID), ("inventory_id", ID), ("customer_id", ID), ("staff_id", ID),
    ("rental_date", DateType()), ("return_date", DateType()),
)
PAYMENT = _schema(
    ("payment_id", ID), ("customer_id", ID), ("staff_id", ID), ("rental_id", ID), ("amount", MONEY)
)

# Rentals and payments as the shops send them: dates are text, checked when a job reads them.
RAW_RENTAL = _schema(
    ("rental_id", ID), ("inventory_id", ID), ("customer_id", ID), ("staff_id", ID), ("rental_date", TEXT), ("return_date", TEXT)
)
RAW_PAYMENT = _schema(
    ("payment_id", ID), ("customer_id", ID), ("staff_id", ID), ("rental_id", ID), ("amount", MONEY), ("payment_date", TEXT)
)

# Film tables by name. ``customer`` is the film shop's customer table; it is kept
# apart from the shared order-processing ``customer`` table of the same name.
FILM_SCHEMAS: dict[str, StructType] = {
    "actor": ACTOR, "category": CATEGORY, "country": COUNTRY, "language": LANGUAGE, "film": FILM,
    "film_actor": FILM_ACTOR, "film_category": FILM_CATEGORY, "city": CITY, "address": ADDRESS,
    "store": STORE, "inventory": INVENTORY, "staff": STAFF, "customer": CUSTOMER_FILM,
    "rental": RENTAL, "payment": PAYMENT,
}

# Shared order-processing tables, used to stand in for the film rental schema.
REGION = _schema(("r_regionkey", INT), ("r_name", TEXT))
NATION = _schema(("n_nationkey", INT), ("n_name", TEXT), ("n_regionkey", INT))
SUPPLIER = _schema(
    ("s_suppkey", ID), ("s_name", TEXT), ("s_nationkey", INT), ("s_acctbal", DoubleType())
)
CUSTOMER = _schema(
    ("c_custkey", ID),
    ("c_name", TEXT),
    ("c_nationkey", INT),
    ("c_acctbal", DoubleType()),
    ("c_mktsegment", TEXT),
)
PART = _schema(
    ("p_partkey", ID),
    ("p_name", TEXT),
    ("p_brand", TEXT),
    ("p_type", TEXT),
    ("p_size", INT),
    ("p_retailprice", DoubleType()),
)
ORDERS = _schema(
    ("o_orderkey", ID),
    ("o_custkey", ID),
    ("o_orderstatus", TEXT),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TS),
    ("o_orderpriority", TEXT),
)
LINEITEM = _schema(
    ("l_orderkey", ID),
    ("l_partkey", ID),
    ("l_suppkey", ID),
    ("l_linenumber", INT),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", TEXT),
    ("l_linestatus", TEXT),
    ("l_shipdate", TS),
)

SCHEMAS: dict[str, StructType] = {
    "restaurants": RESTAURANTS,
    "foods": FOODS,
    "serves": SERVES,
    "chefs": CHEFS,
    "works": WORKS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "sell": SELL,
    "buyers": BUYERS,
    "shop_orders": SHOP_ORDERS,
    "contain": CONTAIN,
    "place": PLACE,
    "film": FILM,
    "inventory": INVENTORY,
    "rental": RAW_RENTAL,
    "payment": RAW_PAYMENT,
    "region": REGION,
    "nation": NATION,
    "supplier": SUPPLIER,
    "customer": CUSTOMER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}

DINING_TABLES = ("restaurants", "foods", "serves", "chefs", "works")
MARKET_TABLES = ("merchants", "products", "sell", "buyers", "shop_orders", "contain", "place")

RENTAL_TABLES = ("film", "inventory", "rental", "payment")

# Source text formats of the date columns, as Spark datetime patterns.
ORDER_DATE_FORMAT = "yyyy-MM-dd"
SALE_DATE_FORMAT = "M/d/yyyy"
