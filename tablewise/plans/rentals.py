"""Questions on the film shops' raw rentals and payments.

The tables come as sent: a row may be sent twice, and dates are text. Rows with the same key are
copies of one rental, payment or film. A date counts only if it is a real one written yyyy-MM-dd.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import order_date
from tablewise.sources.schemas import RENTAL_TABLES
from tablewise.sources.tables import read_table, read_tables
from tablewise.workspace import new_run_dir, run_concurrently

DUE = "decimal(22,2)"


def with_films(rental: DataFrame, inventory: DataFrame, film: DataFrame, *columns: str) -> DataFrame:
    """Each rental once, with columns of the film on the rented copy (NULL if either is unknown)."""
    films = film.select("film_id", *columns).dropDuplicates(["film_id"])
    copies = inventory.select("inventory_id", "film_id").join(films, "film_id")
    return rental.dropDuplicates(["rental_id"]).join(copies, "inventory_id", "left")


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: dt.date) -> DataFrame:
    """Rentals without a return whose last allowed day was before ``as_of``.

    Any text as return date means that the film is back."""
    open_ = rental.where(F.col("return_date").isNull())
    due = F.date_add(order_date("rental_date"), F.col("rental_duration"))
    late = with_films(open_, inventory, film, "title", "rental_duration").withColumn("due_date", due)
    return late.where(F.col("due_date") < F.lit(as_of)).select(
        "rental_id", "customer_id", "title", "due_date", F.date_diff(F.lit(as_of), "due_date").alias("days_overdue"))


def reconciled_rentals(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """What each rental costs (rate per day times days), what was paid for it, and what is open."""
    paid = payment.dropDuplicates(["payment_id"]).groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    days = F.date_diff(order_date("return_date"), order_date("rental_date"))
    due = F.when(days >= 0, F.col("rental_rate") * days).cast(DUE)
    known = with_films(rental, inventory, film, "rental_rate").withColumn("due", due).join(paid, "rental_id", "left")
    total = F.coalesce(F.col("paid").cast(DUE), F.lit(0).cast(DUE))
    return known.select("rental_id", "customer_id", "due", total.alias("paid"), (F.col("due") - total).cast(DUE).alias("balance"))


def unmatched_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Each payment once that names no known rental."""
    return payment.dropDuplicates(["payment_id"]).join(rental.select("rental_id"), "rental_id", "left_anti").select(payment.columns)


def double_booked(rental: DataFrame) -> DataFrame:
    """Rentals of a copy that was still out, with the day on which it is free (NULL: not returned).

    One pass over each copy's rentals in order of their days keeps the latest return so far."""
    began, ended = order_date("rental_date"), order_date("return_date")
    readable = began.isNotNull() & (F.col("return_date").isNull() | (ended >= began))
    rows = rental.dropDuplicates(["rental_id"]).where(readable & F.col("inventory_id").isNotNull()).select(
        "rental_id", "inventory_id", "customer_id", began.alias("rental_date"), ended.alias("return_date"))
    ahead = Window.partitionBy("inventory_id").orderBy(
        "rental_date", F.asc_nulls_last("return_date"), "rental_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({
        "latest": F.max("return_date").over(ahead), "still_out": F.max(F.col("return_date").isNull()).over(ahead)})
    free = F.when(~F.col("still_out"), F.col("latest"))
    return seen.where(F.col("still_out") | (F.col("rental_date") < F.col("latest"))).select(
        "rental_id", "inventory_id", "customer_id", "rental_date", free.alias("busy_until"))


# --- jobs -------------------------------------------------------------------------------


def film_overdue_rentals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Films still out past their last day, as of a date (by default the latest rental date)."""
    t = read_tables(spark, root, RENTAL_TABLES[:3])
    if as_of is None:
        as_of = t["rental"].agg(F.max(order_date("rental_date"))).first()[0]
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return overdue_rentals(t["rental"], t["inventory"], t["film"], as_of)


def film_payment_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write what each rental costs and what was paid, and the payments that belong to no rental."""
    t = read_tables(spark, root, RENTAL_TABLES)
    out_dir = out_dir or new_run_dir(spark, "film_payment_reconciliation")
    balances = reconciled_rentals(t["rental"], t["payment"], t["inventory"], t["film"])
    run_concurrently([
        lambda: balances.write.parquet(f"{out_dir}/rentals"),
        lambda: unmatched_payments(t["payment"], t["rental"]).write.parquet(f"{out_dir}/unmatched_payments"),
    ])
    return spark.read.schema(balances.schema).parquet(f"{out_dir}/rentals")


def film_double_booked_copies(spark: SparkSession, root: str) -> DataFrame:
    """Rentals of copies that had not come back yet."""
    return double_booked(read_table(spark, root, "rental"))


#: Reads a text as a date if it is a real one written yyyy-MM-dd.
_DATE = "case when regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_cast({0} as date) end"
_RENTALS = f"""
    with r as (select distinct on (rental_id) *, {_DATE.format('rental_date')} as began, {_DATE.format('return_date')} as ended
               from rental),
         f as (select distinct on (film_id) * from film)
"""

OVERDUE_RENTALS_SQL = f"""{_RENTALS}, day as (select max(began) as today from r),
    late as (select r.*, title, began + rental_duration as due_date
             from r join inventory using (inventory_id) join f using (film_id) where return_date is null)
    select rental_id, customer_id, title, due_date, today - due_date as days_overdue
    from late, day where due_date < today
"""

PAYMENT_RECONCILIATION_SQL = f"""{_RENTALS},
    cost as (select rental_id, r.customer_id, case when ended >= began then rental_rate * (ended - began) end as due
             from r left join inventory using (inventory_id) left join f using (film_id)),
    sums as (select rental_id, sum(amount) as total from (select distinct on (payment_id) * from payment) group by all)
    select rental_id, customer_id, due, coalesce(total, 0) as paid, due - coalesce(total, 0) as balance
    from cost left join sums using (rental_id)
"""

DOUBLE_BOOKED_SQL = f"""{_RENTALS},
    ok as (select * from r where inventory_id is not null and began is not null
           and (return_date is null or ended >= began)),
    pairs as (select b.*, a.ended as other from ok a join ok b on a.inventory_id = b.inventory_id
              and (a.began, coalesce(a.ended, date '9999-12-31'), a.rental_id)
                  < (b.began, coalesce(b.ended, date '9999-12-31'), b.rental_id))
    select rental_id, inventory_id, any_value(customer_id), any_value(began),
           case when count(other) = count(*) then max(other) end
    from pairs group by rental_id, inventory_id
    having count(other) < count(*) or any_value(began) < max(other)
"""
