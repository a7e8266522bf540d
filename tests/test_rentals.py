"""Rentals, payments, baskets and cohorts: against reference SQL, and laws on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewise.plans import rentals
from tablewise.sources.schemas import RAW_RENTAL


def test_no_payment_is_lost(spark, odd_dir, tmp_out):
    """All that was paid for rentals and all unmatched payments add up to the sum of payments."""
    paid = rentals.film_payment_reconciliation(spark, odd_dir, f"{tmp_out}/run").agg(F.sum("paid")).first()[0]
    unmatched = spark.read.parquet(f"{tmp_out}/run/unmatched_payments")
    payments = spark.read.parquet(f"{odd_dir}/payment.parquet").dropDuplicates(["payment_id"])
    assert unmatched.count() > 0
    assert paid + (unmatched.agg(F.sum("amount")).first()[0] or Decimal(0)) == payments.agg(F.sum("amount")).first()[0]


def test_overdue_as_of_a_day(spark, sf_small):
    found = rentals.film_overdue_rentals(spark, sf_small, "2020-06-01").collect()
    assert found and all(row.due_date + dt.timedelta(row.days_overdue) == dt.date(2020, 6, 1) and row.days_overdue > 0 for row in found)


def test_double_bookings_of_one_copy(spark):
    rows = [(1, "2020-01-01", "2020-01-10"), (2, "2020-01-02", "2020-01-03"), (3, "2020-01-05", "2020-01-06"),
            (4, "2020-01-10", None), (5, "2020-02-30", None), (6, "2020-03-01", "2020-02-01"), (7, "2020-04-01", "2020-04-01")]
    table = spark.createDataFrame([(i, 1, None, None, a, b) for i, a, b in rows + rows], RAW_RENTAL)
    found = {row.rental_id: row.busy_until for row in rentals.double_booked(table).collect()}
    assert found == {2: dt.date(2020, 1, 10), 3: dt.date(2020, 1, 10), 7: None}
