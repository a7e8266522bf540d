"""Integrity rules as audits.

Parquet tables cannot enforce keys or checks, so each rule becomes a question:
which rows break it? Rules are plain data (:class:`Rule`); the functions here
turn them into Spark plans.

* Row-local rules (value lists, bounds, date text) are boolean columns, so every
  such rule of a table is evaluated in one scan with one ``count_if`` each --
  in the same aggregate as the table's key check when it has one.
* A primary key is broken by rows whose key is NULL or occurs more than once:
  keys are counted with a hash aggregate (partial per partition) and the counts
  joined back -- never a window over the key, which would put a hot duplicated
  key in one task.
* A foreign key is broken by child rows whose non-NULL value is absent from the
  parent column: an anti-join, or a left join to the parent's distinct keys when
  rows must be flagged. NULL passes every rule except the primary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.dates import is_invalid_date

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
DOMAIN = "domain"
MIN = "min"
MAX = "max"
RANGE = "range"
DATE = "date"


@dataclass(frozen=True)
class Rule:
    """One integrity rule on ``table.column``.

    ``kind`` is one of ``primary_key``, ``foreign_key`` (against
    ``parent.parent_column``), ``domain`` (``values``), ``min`` / ``max``
    (inclusive ``bound``), ``range`` (inclusive ``bound`` pair, SQL
    ``BETWEEN``) or ``date`` (text in format ``fmt``)."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = field(default_factory=tuple)
    bound: object = None
    fmt: str | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or f"{self.table}.{self.column} {self.kind}"

    @property
    def row_local(self) -> bool:
        return self.kind in (DOMAIN, MIN, MAX, RANGE, DATE)


def primary_key(table, column, name=None) -> Rule:
    return Rule(table, column, PRIMARY_KEY, name=name)


def foreign_key(table, column, parent, parent_column=None, name=None) -> Rule:
    return Rule(table, column, FOREIGN_KEY, parent=parent, parent_column=parent_column or column,
                name=name)


def domain(table, column, values, name=None) -> Rule:
    return Rule(table, column, DOMAIN, values=tuple(values), name=name)


def at_least(table, column, bound, name=None) -> Rule:
    return Rule(table, column, MIN, bound=bound, name=name)


def at_most(table, column, bound, name=None) -> Rule:
    return Rule(table, column, MAX, bound=bound, name=name)


def between(table, column, lo, hi, name=None) -> Rule:
    return Rule(table, column, RANGE, bound=(lo, hi), name=name)


def valid_date(table, column, fmt, name=None) -> Rule:
    return Rule(table, column, DATE, fmt=fmt, name=name)


def breaks(rule: Rule) -> Column:
    """Row-local violation test; NULL values never violate."""
    c = F.col(rule.column)
    if rule.kind == DOMAIN:
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == MIN:
        return c.isNotNull() & (c < F.lit(rule.bound))
    if rule.kind == MAX:
        return c.isNotNull() & (c > F.lit(rule.bound))
    if rule.kind == RANGE:
        lo, hi = rule.bound
        return c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi))
    if rule.kind == DATE:
        return is_invalid_date(c, rule.fmt)
    raise ValueError(f"{rule.kind} is not a row-local rule")


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """Per key value (NULL included): ``n_rows``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row has it."""
    counts = key_counts(df, column)
    return counts.where(F.col(column).isNull() | (F.col("n_rows") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row."""
    keys = parent.select(F.col(parent_column).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__pk"), "left_anti"
    )


def flag_column(rule: Rule) -> str:
    return f"__broken_{rule.table}_{rule.column}_{rule.kind}"


def flag_rows(df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with one boolean column per rule (named by :func:`flag_column`)
    that is true where the row breaks it."""
    out = df
    for rule in rules:
        flag = flag_column(rule)
        if rule.row_local:
            out = out.withColumn(flag, breaks(rule))
        elif rule.kind == PRIMARY_KEY:
            dup = (
                key_counts(df, rule.column)
                .where(F.col("n_rows") > 1)
                .select(F.col(rule.column).alias("__dk"), F.lit(True).alias("__dup"))
            )
            out = (
                out.join(dup, F.col(rule.column) == F.col("__dk"), "left")
                .withColumn(flag, F.col(rule.column).isNull() | F.coalesce(F.col("__dup"), F.lit(False)))
                .drop("__dk", "__dup")
            )
        elif rule.kind == FOREIGN_KEY:
            # Only broken keys are joined back. There are few in sound data, so a parent key
            # that most rows share needs no partition of its own.
            parents = tables[rule.parent].select(F.col(rule.parent_column).alias("__pk"))
            broken = (
                df.select(F.col(rule.column).alias("__bk"))
                .where(F.col("__bk").isNotNull())
                .distinct()
                .join(parents, F.col("__bk") == F.col("__pk"), "left_anti")
            )
            out = (
                out.join(broken, F.col(rule.column) == F.col("__bk"), "left")
                .withColumn(flag, F.col("__bk").isNotNull())
                .drop("__bk")
            )
        else:
            raise ValueError(rule.kind)
    return out


def _row(table: str, column: str, kind: str, value) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(kind).alias("rule"), value.cast("bigint").alias("violations"))


def violation_counts(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name, column_name, rule, violations``.

    Each table is scanned once for its primary key and row-local rules
    together: the row-local counts ride along in the key's hash aggregate
    (partial per partition, so a hot duplicated key collapses map-side), or in
    a single global aggregate when the table has no key rule. Foreign keys
    count anti-join rows."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.row_local or r.kind == PRIMARY_KEY:
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        local = [r for r in rs if r.row_local]
        keys = [r for r in rs if r.kind == PRIMARY_KEY]
        counts = [F.count_if(breaks(r)).alias(f"v{i}") for i, r in enumerate(local)]
        rows = []
        if keys:
            pk = keys[0]
            per_key = tables[table].groupBy(pk.column).agg(F.count(F.lit(1)).alias("__n"), *counts)
            dup = F.col(pk.column).isNull() | (F.col("__n") > 1)
            agg = per_key.agg(
                F.coalesce(F.sum(F.when(dup, F.col("__n")).otherwise(0)), F.lit(0)).alias("__pk"),
                *[F.coalesce(F.sum(f"v{i}"), F.lit(0)).alias(f"v{i}") for i in range(len(local))])
            rows.append(_row(table, pk.column, PRIMARY_KEY, F.col("__pk")))
            for extra in keys[1:]:
                parts.append(
                    duplicate_keys(tables[table], extra.column)
                    .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("violations"))
                    .select(F.lit(table).alias("table_name"), F.lit(extra.column).alias("column_name"),
                            F.lit(PRIMARY_KEY).alias("rule"), F.col("violations").cast("bigint")))
        else:
            agg = tables[table].agg(*counts)
        rows += [_row(table, r.column, r.kind, F.col(f"v{i}")) for i, r in enumerate(local)]
        parts.append(agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*"))
    for r in rules:
        if r.kind == FOREIGN_KEY:
            counted = orphans(tables[r.table], r.column, tables[r.parent], r.parent_column).agg(
                F.count(F.lit(1)).alias("violations"))
            parts.append(counted.select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                        F.lit(r.kind).alias("rule"), F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint"))


def value_violations(df: DataFrame, rule: Rule, label: str | None = None) -> DataFrame:
    """For a row-local rule: one row per distinct offending value with its row count
    (``rule, value, n_rows``)."""
    return (
        df.where(breaks(rule))
        .groupBy(F.col(rule.column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(label or rule.label).alias("rule"), "value", "n_rows")
    )
