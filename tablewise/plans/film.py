"""Questions about the film rental shop, and its forty-two data rules.

Tables (fifteen): ``actor -< film_actor >- film -< film_category >- category``,
``language -< film``, ``country -< city -< address -< {store, staff, customer}``,
``{film, store} -< inventory -< rental -< payment`` and
``{customer, staff} -< {rental, payment}``. The functions take the tables as
DataFrames, so any source can stand behind them.

Two questions exist twice: once as the film script's SQL computes them (joining
``rental_id`` to ``inventory_id`` and ``film_id`` to ``category_id``, and
counting inventory copies by allowed rental period) and once as their own
question asks (renting through the inventory and film categories, and counting
films actually kept for N days).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.numbers import as_double, exact_mean
from tablewise.operators import audit as au
from tablewise.operators.extremes import keep_all_ge, keep_all_le
from tablewise.sources.tables import read_film_tables
from tablewise.workspace import answer_counts, new_run_dir, write_answers

# Allowed values, as the film script declares them.
CATEGORY_NAMES = ("Action", "Animation", "Children", "Classics", "Comedy", "Documentary", "Drama",
                  "Family", "Foreign", "Games", "Horror", "Music", "New", "Sci-Fi", "Sports", "Travel")
SPECIAL_FEATURES = ("Behind the Scenes", "Commentaries", "Deleted Scenes", "Trailers")
RATINGS = ("G", "NC-17", "PG", "PG-13", "R")

FILM_TABLES = ("actor", "category", "country", "language", "film", "film_actor", "film_category",
               "city", "address", "store", "inventory", "staff", "customer", "rental", "payment")

FILM_RULES = (
    au.primary_key("actor", "actor_id"),
    au.primary_key("category", "category_id"),
    au.domain("category", "name", CATEGORY_NAMES),
    au.primary_key("country", "country_id"),
    au.primary_key("language", "language_id"),
    au.primary_key("film", "film_id"),
    au.foreign_key("film", "language_id", "language"),
    au.between("film", "rental_duration", 2, 8),
    au.domain("film", "special_features", SPECIAL_FEATURES),
    au.between("film", "rental_rate", Decimal("0.99"), Decimal("6.99")),
    au.between("film", "length", 30, 200),
    au.domain("film", "rating", RATINGS),
    au.between("film", "replacement_cost", Decimal("5.00"), Decimal("100.00")),
    au.foreign_key("film_actor", "actor_id", "actor"),
    au.foreign_key("film_actor", "film_id", "film"),
    au.foreign_key("film_category", "film_id", "film"),
    au.foreign_key("film_category", "category_id", "category"),
    au.primary_key("city", "city_id"),
    au.foreign_key("city", "country_id", "country"),
    au.primary_key("address", "address_id"),
    au.foreign_key("address", "city_id", "city"),
    au.primary_key("store", "store_id"),
    au.foreign_key("store", "address_id", "address"),
    au.primary_key("inventory", "inventory_id"),
    au.foreign_key("inventory", "film_id", "film"),
    au.foreign_key("inventory", "store_id", "store"),
    au.primary_key("staff", "staff_id"),
    au.foreign_key("staff", "address_id", "address"),
    au.foreign_key("staff", "store_id", "store"),
    au.primary_key("customer", "customer_id"),
    au.foreign_key("customer", "store_id", "store"),
    au.foreign_key("customer", "address_id", "address"),
    au.domain("customer", "active", (0, 1)),
    au.primary_key("rental", "rental_id"),
    au.foreign_key("rental", "inventory_id", "inventory"),
    au.foreign_key("rental", "customer_id", "customer"),
    au.foreign_key("rental", "staff_id", "staff"),
    au.primary_key("payment", "payment_id"),
    au.foreign_key("payment", "customer_id", "customer"),
    au.foreign_key("payment", "staff_id", "staff"),
    au.foreign_key("payment", "rental_id", "rental"),
    au.at_least("payment", "amount", Decimal("0")),
)


def constraint_audit(t) -> DataFrame:
    """One row per film rule: table_name, column_name, rule, violations."""
    return au.violation_counts(t, FILM_RULES)


def _category_means(category, film_category, film) -> DataFrame:
    rows = (
        category.select("category_id", F.col("name").alias("category"))
        .join(film_category.select("film_id", "category_id"), "category_id")
        .join(film.select("film_id", "length"), "film_id")
    )
    return rows.groupBy("category").agg(
        exact_mean(F.sum("length"), F.count("length")).alias("mean")
    )


def category_avg_length(category, film_category, film) -> DataFrame:
    """Mean film length per category name (exact, then double), alphabetically."""
    return _category_means(category, film_category, film).select(
        "category", as_double(F.col("mean")).alias("avg_length")).orderBy("category")


def category_length_extremes(category, film_category, film) -> DataFrame:
    """Categories whose mean length is ``>= ALL`` means, united (as a set) with
    those whose mean is ``<= ALL`` means; one category that is both appears once."""
    means = _category_means(category, film_category, film)
    longest = keep_all_ge(means, "mean")
    shortest = keep_all_le(means, "mean")
    return longest.union(shortest).distinct().select(
        "category", as_double(F.col("mean")).alias("avg_length"))


def _names(customer) -> DataFrame:
    return customer.select("customer_id", "first_name", "last_name")


def renters_except(customer, rental, inventory, film, category, include: str = "Action",
                   exclude: str = "Comedy") -> DataFrame:
    """As the script does it: customers linked to ``include`` minus those linked to
    ``exclude``, joining rental_id to inventory_id and film_id to category_id.
    (The script's extra ``or 'Classics'`` is always false and is left out.)"""
    linked = (
        _names(customer)
        .join(rental.select("customer_id", "rental_id"), "customer_id")
        .join(inventory.select(F.col("inventory_id").alias("rental_id"), "film_id"), "rental_id")
        .join(film.select("film_id"), "film_id")
        .join(category.select(F.col("category_id").alias("film_id"), "name"), "film_id")
    )
    cols = ["customer_id", "first_name", "last_name"]
    return linked.where(F.col("name") == include).select(*cols).subtract(
        linked.where(F.col("name") == exclude).select(*cols))


def rented_x_not_y(customer, rental, inventory, film, film_category, category,
                   include: str = "Action", exclude=("Comedy", "Classics")) -> DataFrame:
    """Customers who rented a film of category ``include`` and no film of any
    ``exclude`` category, through rental -> inventory -> film -> film_category."""
    exclude = [exclude] if isinstance(exclude, str) else list(exclude)
    cats = category.select("category_id", "name").where(F.col("name").isin(include, *exclude))
    film_flags = (
        film_category.select("film_id", "category_id")
        .join(cats, "category_id")
        .join(film.select("film_id"), "film_id", "left_semi")
        .groupBy("film_id")
        .agg(F.max(F.col("name") == include).alias("x"), F.max(F.col("name").isin(*exclude)).alias("y"))
    )
    per_customer = (
        rental.select("customer_id", "inventory_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film_flags, "film_id")
        .groupBy("customer_id")
        .agg(F.max("x").alias("x"), F.max("y").alias("y"))
        .where(F.col("x") & ~F.col("y"))
    )
    return _names(customer).join(per_customer.select("customer_id"), "customer_id")


def top_actors_by_language(film, language, film_actor, actor, language_name: str = "English") -> DataFrame:
    """Actors whose number of film titles in ``language_name`` is ``>= ALL`` actors' counts."""
    films = film.select("film_id", "title", "language_id").join(
        language.where(F.col("name") == language_name).select("language_id"), "language_id")
    counts = (
        films.join(film_actor.select("actor_id", "film_id"), "film_id")
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .groupBy("actor_id", "first_name", "last_name")
        .agg(F.count("title").alias("n_films"))
    )
    return keep_all_ge(counts, "n_films")


def store_duration_count(store, staff, inventory, film, first_name: str = "Mike",
                         days: int = 10) -> DataFrame:
    """As the script does it: per store employing a staff member named
    ``first_name``, inventory copies of films whose allowed rental period is
    ``days`` (a store with two such staff counts every copy twice)."""
    stores = store.select("store_id").join(
        staff.where(F.col("first_name") == first_name).select("store_id"), "store_id")
    return (
        stores.join(inventory.select("store_id", "film_id"), "store_id")
        .join(film.where(F.col("rental_duration") == days).select("film_id", "title"), "film_id")
        .groupBy("store_id")
        .agg(F.count("title").alias("n_films"))
    )


def rented_for_days(rental, inventory, staff, first_name: str = "Mike", days: int = 10) -> DataFrame:
    """Per store where a staff member named ``first_name`` works: distinct films
    whose rentals from that store were returned exactly ``days`` days after
    they were rented."""
    stores = staff.where(F.col("first_name") == first_name).select("store_id").distinct()
    kept = rental.where(F.datediff("return_date", "rental_date") == days).select("inventory_id")
    return (
        kept.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(stores, "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.count_distinct("film_id").alias("n_films"))
    )


def largest_cast(film, film_actor, actor) -> DataFrame:
    """Actors of every film whose cast (film_actor rows with a known actor and a
    known film) is ``>= ALL`` casts, by last name."""
    roles = (
        film_actor.select("actor_id", "film_id")
        .join(actor.select("actor_id"), "actor_id", "left_semi")
        .join(film.select("film_id"), "film_id", "left_semi")
    )
    sizes = roles.groupBy("film_id").agg(F.count(F.lit(1)).alias("cast_size"))
    top = keep_all_ge(sizes, "cast_size").select("film_id")
    return (
        top.join(film_actor.select("film_id", "actor_id"), "film_id")
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .orderBy("last_name")
        .select("film_id", "first_name", "last_name")
    )


def run_film_script(spark: SparkSession, t, out_dir: str, include: str = "Action",
                    exclude: str = "Comedy", language_name: str = "English",
                    first_name: str = "Mike", days: int = 10) -> DataFrame:
    """The whole film script over tables ``t``: write the forty-two-rule report,
    answer and write the six questions as the script wrote them, and return one
    row per question with its number of rows."""
    report = constraint_audit(t)
    answers = {
        "film_category_avg_length": category_avg_length(t["category"], t["film_category"], t["film"]),
        "film_category_length_extremes": category_length_extremes(
            t["category"], t["film_category"], t["film"]),
        "film_renters_except": renters_except(t["customer"], t["rental"], t["inventory"], t["film"],
                                              t["category"], include, exclude),
        "film_top_actors_by_language": top_actors_by_language(
            t["film"], t["language"], t["film_actor"], t["actor"], language_name),
        "film_store_duration_count": store_duration_count(
            t["store"], t["staff"], t["inventory"], t["film"], first_name, days),
        "film_largest_cast": largest_cast(t["film"], t["film_actor"], t["actor"]),
    }
    write_answers(answers, out_dir, before=[lambda: report.write.parquet(f"{out_dir}/rule_report")])
    return answer_counts(spark, out_dir, answers)


# --- jobs over a folder of film tables ---------------------------------------------
# Each reads the fifteen film tables stored as ``<root>/<table>.parquet``.


def film_category_avg_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean film length per category, alphabetically."""
    t = read_film_tables(spark, root)
    return category_avg_length(t["category"], t["film_category"], t["film"])


def film_category_length_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Categories with the longest or the shortest mean film length."""
    t = read_film_tables(spark, root)
    return category_length_extremes(t["category"], t["film_category"], t["film"])


def film_renters_except(spark: SparkSession, root: str, include: str = "Action",
                        exclude: str = "Comedy") -> DataFrame:
    """Customers linked to one category but not another, through the script's join keys."""
    t = read_film_tables(spark, root)
    return renters_except(t["customer"], t["rental"], t["inventory"], t["film"], t["category"],
                          include, exclude)


def film_rented_x_not_y(spark: SparkSession, root: str, include: str = "Action",
                        exclude=("Comedy", "Classics")) -> DataFrame:
    """Customers who rented one category but none of the excluded ones."""
    t = read_film_tables(spark, root)
    return rented_x_not_y(t["customer"], t["rental"], t["inventory"], t["film"], t["film_category"],
                          t["category"], include, exclude)


def film_top_actors_by_language(spark: SparkSession, root: str, language: str = "English") -> DataFrame:
    """Actors tied for the most film titles in one language."""
    t = read_film_tables(spark, root)
    return top_actors_by_language(t["film"], t["language"], t["film_actor"], t["actor"], language)


def film_store_duration_count(spark: SparkSession, root: str, first_name: str = "Mike",
                              days: int = 10) -> DataFrame:
    """Inventory copies with a given allowed rental period, per store of a named staff member."""
    t = read_film_tables(spark, root)
    return store_duration_count(t["store"], t["staff"], t["inventory"], t["film"], first_name, days)


def film_rented_for_days(spark: SparkSession, root: str, first_name: str = "Mike",
                         days: int = 10) -> DataFrame:
    """Distinct films kept exactly N days, per store of a named staff member."""
    t = read_film_tables(spark, root)
    return rented_for_days(t["rental"], t["inventory"], t["staff"], first_name, days)


def film_largest_cast(spark: SparkSession, root: str) -> DataFrame:
    """Actors of every film tied for the largest cast, by last name."""
    t = read_film_tables(spark, root)
    return largest_cast(t["film"], t["film_actor"], t["actor"])


def film_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the film schema's forty-two rules."""
    return constraint_audit(read_film_tables(spark, root))


def film_script_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole film script: rules report, six answers written, row count per answer."""
    out_dir = out_dir or new_run_dir(spark, "film_script_run")
    return run_film_script(spark, read_film_tables(spark, root), out_dir)
