"""Small hand-built inputs where the script's reading and the question's reading differ.

All names, ids and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tablewise.operators.extremes import keep_all_ge, keep_all_le, keep_group_extremes
from tablewise.plans import film, market as mk
from tablewise.sources.schemas import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0)


def _market(spark, **rows):
    """The seven market tables, empty unless rows are given."""
    out = {}
    for name in ("merchants", "products", "sell", "buyers", "shop_orders", "contain", "place"):
        out[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return out


def _sell(mid, pid, price, qty=5):
    return (mid, pid, D(price), qty, T0)


def _args(t, *names):
    return [t[n] for n in names]


PURCHASE = ("products", "contain", "shop_orders", "place", "buyers")
SALES = ("merchants", "sell", "contain", "shop_orders", "place")
SPEND = ("merchants", "sell", "products", "contain", "shop_orders", "place", "buyers")


def test_all_ge_keeps_ties_and_follows_sql_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 3)], "k int, v int")
    assert sorted(r.k for r in keep_all_ge(df, "v").collect()) == [1, 2]
    assert [r.k for r in keep_all_le(df, "v").collect()] == [3]
    with_null = spark.createDataFrame([(5,), (None,)], "v int")
    assert keep_all_ge(df, "v", among=with_null).count() == 0
    empty = spark.createDataFrame([], "v int")
    rows = spark.createDataFrame([(1, None), (2, 4)], "k int, v int")
    assert keep_all_ge(rows, "v", among=empty).count() == 2


def test_group_extremes_single_group_appears_once(spark):
    df = spark.createDataFrame([("m", "a", 7)], "g string, c string, v int")
    out = keep_group_extremes(df, ["g"], "v", label="extreme").collect()
    assert [(r.c, r.extreme) for r in out] == [("a", "both")]


def test_unlisted_product_with_listed_twin_is_not_returned(spark):
    t = _market(spark,
                products=[(1, "Router", "Networking", "fast"), (2, "Router", "Networking", "fast"),
                          (3, "Monitor", "Peripheral", None)],
                sell=[_sell(9, 1, "10.00")])
    got = [tuple(r) for r in mk.unlisted_products(t["products"], t["sell"]).collect()]
    assert got == [("Monitor", None)]


def _one_buyer_both_products(spark):
    return _market(
        spark,
        products=[(1, "Super Drive", "Peripheral", "SATA drive"), (2, "Router", "Networking", "router")],
        buyers=[(100, "Ann Example", "X", "Y")],
        shop_orders=[(10, "UPS", D("1.00"))],
        contain=[(10, 1), (10, 2)],
        place=[(100, 10, "2020-01-01", T0)],
    )


def test_purchase_count_except_as_written_and_as_asked(spark):
    t = _one_buyer_both_products(spark)
    written = mk.purchase_count_except(*_args(t, *PURCHASE), "Super Drive", "Router").collect()
    assert [tuple(r) for r in written] == [("Super Drive", 1)]
    asked = mk.bought_x_not_y(*_args(t, *PURCHASE), "SATA", "Router").collect()
    assert asked[0].n_customers == 0


def test_one_line_two_sellers_gives_two_identical_rows(spark):
    t = _market(spark,
                products=[(1, "Laptop", "Computer", "x")],
                sell=[_sell(7, 1, "99.00"), _sell(8, 1, "99.00")],
                buyers=[(100, "Ann Example", None, None)],
                shop_orders=[(10, "UPS", D("1.00"))],
                contain=[(10, 1)],
                place=[(100, 10, "2020-01-01", T0)])
    rows = mk.customer_purchases(t["buyers"], t["place"], t["shop_orders"], t["contain"], t["products"],
                                 t["sell"], "Ann Example").collect()
    assert [tuple(r) for r in rows] == [("Ann Example", "Laptop", D("99.00"))] * 2


def test_annual_value_as_written_and_revenue_as_asked(spark):
    t = _market(spark,
                merchants=[(1, "Shop", None, None)],
                sell=[_sell(1, 1, "10.00", qty=3)],
                shop_orders=[(10, "UPS", D("1.00")), (11, "UPS", D("1.00"))],
                contain=[(10, 1), (11, 1)],
                place=[(100, 10, "2020-05-01", T0), (100, 11, "2020-06-01", T0)])
    totals = mk.merchant_year_totals(*_args(t, *SALES))
    value = mk.annual_value(totals).collect()
    assert [(r.merchant, r.sales_year, float(r.mean)) for r in value] == [("Shop", 2020, 30.0)]
    revenue = mk.annual_revenue(totals).collect()
    assert [(r.merchant, r.sales_year, r.revenue) for r in revenue] == [("Shop", 2020, D("20.00"))]


def test_top_row_ties_go_to_the_smaller_key(spark):
    t = _market(spark,
                merchants=[(1, "Beta", None, None), (2, "Alpha", None, None)],
                sell=[_sell(1, 1, "10.00"), _sell(2, 1, "10.00")],
                shop_orders=[(10, "UPS", D("1.00"))],
                contain=[(10, 1)],
                place=[(100, 10, "2021-01-01", T0)])
    totals = mk.merchant_year_totals(*_args(t, *SALES))
    assert [r.merchant for r in mk.top_annual_revenue(totals).collect()] == ["Alpha"]


def test_top_product_sellers_and_best_category_disagree(spark):
    t = _market(spark,
                merchants=[(1, "Shop", None, None)],
                products=[(1, "Router", "A", None), (2, "Monitor", "B", None)],
                sell=[_sell(1, 1, "1.00"), _sell(1, 2, "50.00")],
                shop_orders=[(10, "UPS", D("1.00")), (11, "UPS", D("1.00")), (12, "UPS", D("1.00"))],
                contain=[(10, 1), (11, 1), (12, 2)],
                place=[(100, 10, "2020-01-01", T0), (100, 11, "2020-01-01", T0),
                       (100, 12, "2020-01-01", T0)])
    written = mk.top_product_sellers(t["products"], t["contain"], t["shop_orders"], t["sell"],
                                     t["merchants"]).collect()
    assert [tuple(r) for r in written] == [("Shop", "A")]
    asked = mk.best_category(t["merchants"], t["sell"], t["products"], t["contain"], t["shop_orders"],
                             t["place"]).collect()
    assert [(r.category, r.revenue) for r in asked] == [("B", D("50.00"))]


def test_spend_extremes_compare_text_but_spenders_compare_numbers(spark):
    buyers = [(100 + i, name, None, None) for i, name in enumerate(["Low", "Mid", "High"])]
    totals = {"Low": "800.00", "Mid": "9000.00", "High": "10000.00"}
    products = [(i, f"P{i}", "Computer", None) for i in range(3)]
    sell = [_sell(1, i, totals[name], qty=1) for i, (_, name, _, _) in enumerate(buyers)]
    orders = [(10 + i, "UPS", D("1.00")) for i in range(3)]
    contain = [(10 + i, i) for i in range(3)]
    place = [(100 + i, 10 + i, "2020-01-01", T0) for i in range(3)]
    t = _market(spark, merchants=[(1, "Shop", None, None)], products=products, sell=sell, buyers=buyers,
                shop_orders=orders, contain=contain, place=place)
    tot = mk.merchant_customer_totals(*_args(t, *SPEND))
    text = {r.customer: r.total_text for r in mk.spend_extremes(tot).collect()}
    assert text == {"Mid": "9,000.00", "High": "10,000.00"}
    num = {r.customer for r in mk.top_bottom_spenders(tot).collect()}
    assert num == {"Low", "High"}


def test_spend_extremes_null_text_empties_the_merchant(spark):
    t = _market(spark,
                merchants=[(1, "Shop", None, None)],
                products=[(1, "P", "Computer", None), (2, "Q", "Computer", None)],
                sell=[(1, 1, None, 1, T0), _sell(1, 2, "5.00", qty=1)],
                buyers=[(100, "A", None, None), (101, "B", None, None)],
                shop_orders=[(10, "UPS", D("1.00")), (11, "UPS", D("1.00"))],
                contain=[(10, 1), (11, 2)],
                place=[(100, 10, "2020-01-01", T0), (101, 11, "2020-01-01", T0)])
    tot = mk.merchant_customer_totals(*_args(t, *SPEND))
    assert mk.spend_extremes(tot).count() == 0
    assert [r.customer for r in mk.top_bottom_spenders(tot).collect()] == ["B"]


def test_shipping_extremes_ignore_null_mean_and_cheapest_puts_it_first(spark):
    orders = spark.createDataFrame(
        [(1, "UPS", D("5.00")), (2, "UPS", D("7.00")), (3, "DHL", None), (4, "FedEx", D("6.00"))],
        SCHEMAS["shop_orders"])
    assert [r.shipping_method for r in mk.cheapest_shipping(orders).collect()] == ["DHL"]
    ext = {r.shipping_method: r.extreme for r in mk.shipping_method_extremes(orders).collect()}
    assert ext == {"UPS": "both", "FedEx": "both"}


def test_latest_listing_wins_in_any_batch_order(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(1, 1, D("5.00"), 3, T0), (1, 1, D("4.00"), 0, later), (1, 1, D("3.00"), 9, later),
            (1, 1, D("4.00"), 0, later)]
    sell = spark.createDataFrame(rows, SCHEMAS["sell"])
    a, b = sell.limit(2), sell.subtract(sell.limit(2))
    once = mk.merge_listings(None, sell).collect()
    split = mk.merge_listings(mk.merge_listings(None, b), a).collect()
    again = mk.merge_listings(mk.merge_listings(None, sell), sell).collect()
    assert once == split == again == [(1, 1, D("4.00"), 0, later)]


def test_discount_rounds_half_away_from_zero_and_keeps_other_rows(spark):
    t = _market(spark,
                merchants=[(1, "Shop", None, None), (2, "Other", None, None)],
                products=[(1, "Router", "Networking", None), (1, "Router", "Networking", None)],
                sell=[_sell(1, 1, "0.05"), _sell(2, 1, "0.05"), (1, 1, None, 1, T0)])
    rows = mk.apply_discount(t["sell"], t["merchants"], t["products"], "Shop", "Networking", 0.5).collect()
    got = sorted((r.mid, str(r.price)) for r in rows)
    # 0.05 * 0.5 = 0.025 rounds up to 0.03; other merchants and NULL prices stay as they were.
    assert got == [(1, "0.03"), (1, "None"), (2, "0.05")]


def test_late_arrival_days_are_whole_days_from_midnight(spark):
    place = spark.createDataFrame(
        [(1, 1, "2020-01-01", dt.datetime(2020, 2, 1, 0, 0)),
         (2, 2, "2020-01-01", dt.datetime(2020, 1, 31, 23, 59)),
         (3, 3, "2020-02-30", dt.datetime(2021, 1, 1))],
        SCHEMAS["place"])
    got = [(r.cid, r.days_late) for r in mk.late_arrivals(place, 30).collect()]
    assert got == [(1, 31)]


def _film(spark):
    """A tiny shop: customer 1 rents film 1 (Action) and film 2 (Classics)."""
    s = spark.createDataFrame
    return {
        "customer": s([(1, "Ann", "Example")], "customer_id bigint, first_name string, last_name string"),
        "rental": s([(1, 1, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 11)),
                     (2, 2, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 11))],
                    "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date date, "
                    "return_date date"),
        "inventory": s([(1, 1, 7), (2, 2, 7)], "inventory_id bigint, film_id bigint, store_id bigint"),
        "film": s([(1, "Alpha", 5), (2, "Beta", 5)], "film_id bigint, title string, rental_duration int"),
        "category": s([(1, "Action"), (2, "Classics")], "category_id bigint, name string"),
        "film_category": s([(1, 1), (2, 2)], "film_id bigint, category_id bigint"),
        "store": s([(7,)], "store_id bigint"),
        "staff": s([(1, "Mike", 7)], "staff_id bigint, first_name string, store_id bigint"),
    }


def test_renters_except_as_written_and_as_asked(spark):
    t = _film(spark)
    written = film.renters_except(t["customer"], t["rental"], t["inventory"], t["film"], t["category"],
                                  "Action", "Comedy")
    assert [r.customer_id for r in written.collect()] == [1]
    asked = film.rented_x_not_y(t["customer"], t["rental"], t["inventory"], t["film"], t["film_category"],
                                t["category"], "Action", ("Comedy", "Classics"))
    assert asked.count() == 0


def test_store_duration_as_written_and_rented_days_as_asked(spark):
    t = _film(spark)
    assert film.store_duration_count(t["store"], t["staff"], t["inventory"], t["film"], "Mike", 10).count() == 0
    rented = film.rented_for_days(t["rental"], t["inventory"], t["staff"], "Mike", 10).collect()
    assert [(r.store_id, r.n_films) for r in rented] == [(7, 2)]


def test_largest_casts_tie_and_skip_unknown_actors(spark):
    """Films 1 and 2 have two known actors each; film 3 has more rows, but unknown actors."""
    actor = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", "Abe")], "actor_id long, first_name string, last_name string")
    films = spark.createDataFrame([(i,) for i in (1, 2, 3)], "film_id long")
    cast = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (1, 3), (8, 3), (9, 3), (1, 7), (2, 7), (3, 7)], "actor_id long, film_id long")
    got = [tuple(row) for row in film.largest_cast(films, cast, actor).collect()]
    assert [row[2] for row in got] == ["Abe", "Kim", "Kim", "Lee"]
    assert sorted(got) == [(1, "Ann", "Lee"), (1, "Bo", "Kim"), (2, "Bo", "Kim"), (2, "Cy", "Abe")]


def test_namesake_actors_are_counted_separately(spark):
    s = spark.createDataFrame
    films = s([(1, "A", 0), (2, "B", 0)], "film_id bigint, title string, language_id bigint")
    language = s([(0, "English")], "language_id bigint, name string")
    actor = s([(1, "Sam", "Lee"), (2, "Sam", "Lee")], "actor_id bigint, first_name string, last_name string")
    cast = s([(1, 1), (1, 2), (2, 1)], "actor_id bigint, film_id bigint")
    got = film.top_actors_by_language(films, language, cast, actor, "English").collect()
    assert [(r.actor_id, r.n_films) for r in got] == [(1, 2)]


@pytest.mark.parametrize("text,valid", [("2024-02-29", True), ("2023-02-29", False), ("2020/03/15", False),
                                        ("0000-01-01", False), ("2019-1-01", False)])
def test_order_date_strictness(spark, text, valid):
    from tablewise.functions.dates import order_date

    got = spark.createDataFrame([(text,)], "t string").select(order_date("t").alias("d")).first().d
    assert (got is not None) == valid
