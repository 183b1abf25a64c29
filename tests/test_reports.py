"""Audits, quality checks, verdicts, delivery and profiling against DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from fraudscope.model import prepare
from fraudscope.operators import identifiers, profile, quality, verdicts
from fraudscope.plans import catalog
from fraudscope.sources import feed

CASES = [
    ("duplicate_accounts", identifiers.DUPLICATE_ACCOUNTS_SQL),
    ("shared_identifier_summary", identifiers.SHARED_IDENTIFIER_SUMMARY_SQL),
    ("top_shared_identifiers", identifiers.TOP_SHARED_IDENTIFIERS_SQL),
    ("fraud_rate_by_sharing", identifiers.FRAUD_RATE_BY_SHARING_SQL),
    ("repeated_records", quality.REPEATED_RECORDS_SQL),
    ("validate_records", quality.VALIDATE_RECORDS_SQL),
    ("orphan_transaction_refs", quality.ORPHAN_TRANSACTION_REFS_SQL),
    ("mixed_label_emails", quality.MIXED_LABEL_EMAILS_SQL),
    ("upsert_verdicts", verdicts.UPSERT_VERDICTS_SQL),
    ("verdict_changes", verdicts.VERDICT_CHANGES_SQL),
    ("verdict_summary", verdicts.VERDICT_SUMMARY_SQL),
    ("confusion_matrix", verdicts.CONFUSION_MATRIX_SQL),
    ("accuracy", verdicts.ACCURACY_SQL),
    ("classification_report", verdicts.CLASSIFICATION_REPORT_SQL),
    ("redelivered_messages", feed.REDELIVERED_MESSAGES_SQL),
    ("late_messages", feed.LATE_MESSAGES_SQL),
    ("table_shapes", profile.TABLE_SHAPES_SQL),
    ("column_summary", profile.COLUMN_SUMMARY_SQL),
    ("value_counts", profile.VALUE_COUNTS_SQL),
    ("describe_features", profile.DESCRIBE_FEATURES_SQL),
    ("correlation_matrix", profile.CORRELATION_MATRIX_SQL),
    ("label_correlation_ranking", profile.LABEL_CORRELATION_RANKING_SQL),
    ("class_means", profile.CLASS_MEANS_SQL),
    ("class_box_stats", profile.CLASS_BOX_STATS_SQL),
    ("batch_feature_comparison", profile.BATCH_FEATURE_COMPARISON_SQL),
    ("train_test_split", prepare.TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, mid_dir, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, mid_dir), sql, mid_dir)


def _union_find_components(mid_dir: str) -> dict[int, int]:
    """Brute force: union every pair of accounts holding the same non-null value."""
    rows = duck(mid_dir).execute(
        "SELECT account_id, customer.customerEmail, customer.customerPhone, customer.customerDevice,"
        " customer.customerIPAddress, customer.customerBillingAddress FROM account_records"
    ).fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    first = {}
    for r in rows:
        for k in range(1, 6):
            if r[k] is None:
                continue
            key = (k, r[k])
            if key in first:
                ra, rb = find(first[key]), find(r[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                first[key] = r[0]
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    return {a: min(ms) for ms in members.values() for a in ms}


def test_link_components_match_union_find(spark, mid_dir):
    want = _union_find_components(mid_dir)
    got = {r["account_id"]: r for r in catalog.account_link_components(spark, mid_dir).collect()}
    assert {a: r["component_id"] for a, r in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["component_size"] == sizes[r["component_id"]] for r in got.values())


def test_approx_distinct_within_five_percent(spark, mid_dir):
    exact = dict(
        duck(mid_dir).execute(
            "SELECT 'email', count(DISTINCT customer.customerEmail) FROM account_records UNION ALL "
            "SELECT 'billing_address', count(DISTINCT customer.customerBillingAddress) FROM account_records"
        ).fetchall()
    )
    got = {r["identifier"]: r["approx_distinct"] for r in catalog.approx_distinct_identifiers(spark, mid_dir).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quartiles_rank_error(spark, mid_dir):
    approx = {r["column_name"]: r for r in catalog.approx_describe_features(spark, mid_dir).collect()}
    con = duck(mid_dir)
    for col in ["TotalOrders", "AverageOrderAmount"]:
        vals = sorted(
            v for (v,) in con.execute(
                f"SELECT {col}::DOUBLE FROM ({catalog.features.FEATURE_MATRIX_SQL}) WHERE fraudulent IS NOT NULL"
            ).fetchall()
        )
        n = len(vals)
        for key, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            p = approx[col][key]
            below = sum(v < p - 1e-9 for v in vals)
            above = sum(v > p + 1e-9 for v in vals)
            assert min(abs(v - p) for v in vals) <= 1e-9
            assert below <= q * n + 0.01 * n and above <= (1 - q) * n + 0.01 * n


def test_heavy_emails_cover_threshold(spark, mid_dir):
    got = {r["customerEmail"]: r["approx_count"] for r in catalog.approx_top_emails(spark, mid_dir).collect()}
    con = duck(mid_dir)
    n = con.execute("SELECT count(*) FROM account_records").fetchall()[0][0]
    exact = dict(
        con.execute(
            "SELECT customer.customerEmail, count(*) FROM account_records "
            "WHERE customer.customerEmail IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.005 * n and abs(c - exact[e]) <= 0.001 * n for e, c in got.items())
