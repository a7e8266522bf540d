"""Random small inputs: the ALL rewrites against DuckDB's own ALL quantifier."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewise.operators.extremes import keep_all_ge, keep_all_le, keep_group_extremes

VALUES = st.lists(st.one_of(st.none(), st.integers(-2, 2)), max_size=5)
GROUPED = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-2, 2))),
                   max_size=7)


def _duck(tables: dict) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, (schema, rows) in tables.items():
        con.execute(f"create table {name} ({schema})")
        if rows:
            con.executemany(f"insert into {name} values ({', '.join('?' * len(rows[0]))})", rows)
    return con


@settings(max_examples=30, deadline=None)
@given(xs=VALUES, ys=VALUES)
def test_global_all_matches_sql(spark, xs, ys):
    xrows = list(enumerate(xs))
    x = spark.createDataFrame(xrows, "i int, v int")
    y = spark.createDataFrame([(v,) for v in ys], "v int")
    con = _duck({"xs": ("i int, v int", xrows), "ys": ("v int", [(v,) for v in ys])})
    for op, keep in ((">=", keep_all_ge), ("<=", keep_all_le)):
        got = sorted(r.i for r in keep(x, "v", among=y).collect())
        want = sorted(r[0] for r in con.execute(f"select i from xs where v {op} all (select v from ys)").fetchall())
        assert got == want, (op, xs, ys)


@settings(max_examples=30, deadline=None)
@given(rows=GROUPED)
def test_correlated_all_matches_sql(spark, rows):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, i int, v int")
    con = _duck({"t": ("g varchar, i int, v int", data)})
    got = sorted(r.i for r in keep_group_extremes(df, ["g"], "v").collect())
    want = sorted(r[0] for r in con.execute(
        "select i from t where v >= all (select v from t t2 where t2.g = t.g) "
        "or v <= all (select v from t t2 where t2.g = t.g)").fetchall())
    assert got == want, rows


FEED = st.lists(
    st.tuples(st.integers(1, 2), st.integers(1, 2), st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 2)),
    min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(rows=FEED, cut=st.integers(0, 8), again=st.booleans())
def test_listing_merge_is_order_free_and_idempotent(spark, rows, cut, again):
    import datetime as dt
    from decimal import Decimal

    from tablewise.plans.market import merge_listings
    from tablewise.sources.schemas import SELL

    t0 = dt.datetime(2020, 1, 1)
    data = [(m, p, None if pr is None else Decimal(pr), q, t0 + dt.timedelta(days=d)) for m, p, pr, q, d in rows]
    first, second = data[:cut], data[cut:]
    df = spark.createDataFrame

    def merged(*batches):
        current = None
        for b in batches:
            current = merge_listings(current, df(b, SELL))
        return sorted(current.collect())

    whole = merged(data)
    assert merged(second, first) == whole
    if again:
        assert merged(data, data) == whole
    # One row per (mid, pid): the greatest (updated_at, price, stock) with NULL smallest.
    best = {}
    for m, p, pr, q, ts in data:
        key = (ts, (pr is not None, pr or 0), (q is not None, q or 0))
        if (m, p) not in best or key > best[(m, p)][0]:
            best[(m, p)] = (key, (m, p, pr, q, ts))
    assert whole == sorted(v for _, v in best.values())
