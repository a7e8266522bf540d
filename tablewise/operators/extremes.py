"""Quantified comparisons: SQL's ``x >= ALL (q)`` and ``x <= ALL (q)``.

Spark SQL has no ``ALL`` quantifier. Its meaning is kept exactly by summarising
the compared values ``v`` as ``n = count(*)``, ``nn = count(v)`` and
``m = max(v)`` (or ``min``) and keeping a row when::

    n = 0  OR  (nn = n AND x >= m)

so an empty subquery keeps every row (even a NULL ``x``) and a single NULL in
the subquery keeps none. ``LIMIT 1`` would lose ties and ``rank() = 1`` differs
on NULL, so neither is used.

Global comparisons use a one-row scalar subquery: Spark computes the summary
once, with partial aggregation on every partition, and substitutes it as a
literal in the filter -- no cross join and no single-partition window.
Per-group comparisons aggregate one summary row per group (again partially, so
a hot group never lands whole in one task) and join it back on the group key.
Adaptive execution broadcasts the summary when it turns out small. With more
groups than that, all rows of a group meet its summary in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SQL_ALL = "sql_all"
IGNORE_NULLS = "ignore_nulls"


def _summary_cols(value: str, want_max: bool, want_min: bool) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("n"), F.count(F.col(value)).alias("nn")]
    if want_max:
        cols.append(F.max(value).alias("hi"))
    if want_min:
        cols.append(F.min(value).alias("lo"))
    return cols


def _keep(x: Column, n: Column, nn: Column, bound: Column, op: str, nulls: str) -> Column:
    cmp = x >= bound if op == ">=" else x <= bound
    if nulls == SQL_ALL:
        return (n == 0) | ((nn == n) & cmp)
    # Ignore NULL values on both sides: compare non-NULL x with the extreme of the non-NULL values.
    return x.isNotNull() & cmp


def keep_all_ge(df: DataFrame, value: str, among: DataFrame | None = None,
                among_value: str | None = None, nulls: str = SQL_ALL) -> DataFrame:
    """Rows of ``df`` whose ``value`` is ``>= ALL`` values of ``among`` (default: ``df``)."""
    return _keep_global(df, value, among, among_value, want_max=True, want_min=False, nulls=nulls)


def keep_all_le(df: DataFrame, value: str, among: DataFrame | None = None,
                among_value: str | None = None, nulls: str = SQL_ALL) -> DataFrame:
    """Rows of ``df`` whose ``value`` is ``<= ALL`` values of ``among`` (default: ``df``)."""
    return _keep_global(df, value, among, among_value, want_max=False, want_min=True, nulls=nulls)


def _keep_global(df, value, among, among_value, want_max, want_min, nulls):
    src = df if among is None else among
    src_value = among_value or value
    s = src.select(F.struct(*_summary_cols(src_value, want_max, want_min)).alias("s")).scalar()
    x = F.col(value)
    conds = []
    if want_max:
        conds.append(_keep(x, s["n"], s["nn"], s["hi"], ">=", nulls))
    if want_min:
        conds.append(_keep(x, s["n"], s["nn"], s["lo"], "<=", nulls))
    cond = conds[0] if len(conds) == 1 else conds[0] | conds[1]
    return df.where(cond)


def label_global_extremes(df: DataFrame, value: str, label: str = "extreme",
                          nulls: str = IGNORE_NULLS) -> DataFrame:
    """Rows whose ``value`` is the largest or the smallest, ties kept, labelled
    ``'highest'``, ``'lowest'`` or ``'both'``; each row appears once."""
    s = df.select(F.struct(*_summary_cols(value, True, True)).alias("s")).scalar()
    x = F.col(value)
    hi = _keep(x, s["n"], s["nn"], s["hi"], ">=", nulls)
    lo = _keep(x, s["n"], s["nn"], s["lo"], "<=", nulls)
    return df.where(hi | lo).withColumn(
        label,
        F.when(hi & lo, F.lit("both")).when(hi, F.lit("highest")).otherwise(F.lit("lowest")),
    )


def keep_group_extremes(df: DataFrame, keys: Sequence[str], value: str, highest: bool = True,
                        lowest: bool = True, nulls: str = SQL_ALL,
                        label: str | None = None, few_groups: bool = False) -> DataFrame:
    """Per group of ``keys``, rows whose ``value`` is ``>= ALL`` and/or ``<= ALL``
    values of their group (a correlated ``ALL`` subquery), ties kept.

    With ``nulls=SQL_ALL`` a group holding a NULL value returns nothing, as in
    SQL; with ``IGNORE_NULLS`` NULL values are skipped. A row whose key is NULL
    correlates with no row, so under SQL rules it faces an empty subquery and is
    kept. ``label`` adds a column saying ``'highest'``, ``'lowest'`` or ``'both'``.
    With ``few_groups`` every task gets all summaries, so the rows need no shuffle by group.
    """
    keys = list(keys)
    summary = df.groupBy(*keys).agg(*_summary_cols(value, highest, lowest))
    # Rename the summary's keys so the join condition is explicit.
    skeys = [f"__k{i}" for i in range(len(keys))]
    helpers = ["n", "nn", *["hi"] * highest, *["lo"] * lowest]
    summary = summary.select(*[F.col(k).alias(sk) for k, sk in zip(keys, skeys)],
                             *[F.col(c).alias(f"__{c}") for c in helpers])
    # A plain ``=`` would drop NULL keys from the summary's side alone, and Spark would then
    # work out ``df`` twice instead of reading its shuffled rows again.
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(sk)) for k, sk in zip(keys, skeys)])
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    joined = df.join(F.broadcast(summary) if few_groups else summary, same, "left")
    n, nn = (F.when(known, F.col(c)).otherwise(0) for c in ("__n", "__nn"))
    x = F.col(value)
    hi = _keep(x, n, nn, F.when(known, F.col("__hi")), ">=", nulls) if highest else F.lit(False)
    lo = _keep(x, n, nn, F.when(known, F.col("__lo")), "<=", nulls) if lowest else F.lit(False)
    out = joined.where(hi | lo)
    if label:
        out = out.withColumn(
            label,
            F.when(hi & lo, F.lit("both")).when(hi, F.lit("highest")).otherwise(F.lit("lowest")),
        )
    return out.drop(*skeys, *[f"__{c}" for c in helpers])
