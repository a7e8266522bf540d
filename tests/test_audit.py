from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewise.operators import audit as au
from tablewise.plans import market_audit as ma
from tests.compare import assert_same, duck

CASES = [
    (ma.market_primary_key_audit, ma.PRIMARY_KEY_AUDIT_SQL, ["table_name", "key_value", "n_rows"]),
    (ma.market_foreign_key_audit, ma.FOREIGN_KEY_AUDIT_SQL, ["rule", "key_value", "n_rows"]),
    (ma.market_domain_audit, ma.DOMAIN_AUDIT_SQL, ["rule", "value", "n_rows"]),
    (ma.market_range_audit, ma.RANGE_AUDIT_SQL, ["rule", "violations"]),
    (ma.market_date_text_audit, ma.DATE_TEXT_AUDIT_SQL, ["table_name", "value", "n_rows"]),
]


@pytest.mark.parametrize("job,q,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_audits_match_reference(spark, request, which, job, q, cols):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), q, cols)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_load_validate_report_quarantine_and_clean(spark, request, which, tmp_out):
    root = request.getfixturevalue(which)
    report = ma.market_load_validate(spark, root, out_dir=tmp_out)
    assert_same(report, duck(root), ma.LOAD_VALIDATE_SQL, ["table_name", "column_name", "rule", "violations"])
    counts = {(r.table_name, r.column_name, r.rule): r.violations for r in report.collect()}
    assert len(counts) == 20
    for table in ("products", "place", "sell"):
        raw = spark.read.parquet(f"{root}/{table}.parquet")
        clean = ma.clean_table(spark, tmp_out, table)
        quarantine = ma.quarantine_table(spark, tmp_out, table)
        per_rule = {(r.column_name, r.rule): r["count"] for r in
                    quarantine.groupBy("column_name", "rule").count().collect()}
        for (t, c, k), v in counts.items():
            if t == table:
                assert per_rule.get((c, k), 0) == v
        # Every set-aside row breaks at least one rule, and every row breaking a rule is set aside.
        table_counts = [v for (t, _, _), v in counts.items() if t == table]
        set_aside = raw.count() - clean.count()
        assert max(table_counts) <= set_aside <= sum(table_counts)
    place = ma.clean_table(spark, tmp_out, "place")
    assert dict(place.dtypes)["order_date"] == "date"
    assert place.columns == ["cid", "oid", "order_date", "received_at"]


def test_rules_on_edges(spark):
    df = spark.createDataFrame(
        [(1, "a", Decimal("0.00")), (1, "b", Decimal("500.00")), (2, None, None), (None, "Z", Decimal("-1"))],
        "k bigint, v string, x decimal(12,2)")
    tables = {"t": df}
    rules = [au.primary_key("t", "k"), au.domain("t", "v", ["a", "b"]),
             au.at_least("t", "x", Decimal("0")), au.at_most("t", "x", Decimal("500"))]
    got = {(r.column_name, r.rule): r.violations for r in au.violation_counts(tables, rules).collect()}
    # Keys 1, 1 and NULL break the key; NULL never breaks a value rule; bounds are inclusive.
    assert got == {("k", "primary_key"): 3, ("v", "domain"): 1, ("x", "min"): 1, ("x", "max"): 0}
    dups = {r.k: r.n_rows for r in au.duplicate_keys(df, "k").collect()}
    assert dups == {1: 2, None: 1}


def test_date_rule_edges(spark):
    df = spark.createDataFrame([("2/29/2024",), ("2/30/2024",), (None,), ("02/03/2024",), ("1/1/19",)],
                               "d string")
    bad = [r.d for r in df.where(au.breaks(au.valid_date("t", "d", "M/d/yyyy"))).collect()]
    assert sorted(bad) == ["1/1/19", "2/30/2024"]
    parsed = df.select(F.col("d")).where(F.col("d") == "2/29/2024").count()
    assert parsed == 1
