"""Flat tables and pooled features against DuckDB reference SQL, plus edge records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from fraudscope.operators import features, flatten
from fraudscope.plans import catalog
from fraudscope.schema import ACCOUNT_RECORD_TYPE, FEATURES

CASES = [
    ("flatten_customers", flatten.FLATTEN_CUSTOMERS_SQL),
    ("flatten_orders", flatten.FLATTEN_ORDERS_SQL),
    ("flatten_payment_methods", flatten.FLATTEN_PAYMENT_METHODS_SQL),
    ("flatten_transactions", flatten.FLATTEN_TRANSACTIONS_SQL),
    ("email_count", features.EMAIL_COUNT_SQL),
    ("shared_billing_address", features.SHARED_BILLING_ADDRESS_SQL),
    ("customer_features", features.CUSTOMER_FEATURES_SQL),
    ("order_features", features.ORDER_FEATURES_SQL),
    ("payment_method_features", features.PAYMENT_METHOD_FEATURES_SQL),
    ("transaction_features", features.TRANSACTION_FEATURES_SQL),
    ("feature_matrix", features.FEATURE_MATRIX_SQL),
    ("scoring_feature_matrix", features.SCORING_FEATURE_MATRIX_SQL),
    ("email_features", features.EMAIL_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, mid_dir, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, mid_dir), sql, mid_dir)


def _cust(email, phone="p", device="d", ip="i", bill=None):
    return (email, phone, device, ip, bill)


def edge_records(spark):
    """Six hand-built records covering pooling, empty and missing arrays and odd values."""

    def o(i, amt, state, ship):
        return (i, amt, state, ship)

    def pm(i, fail, typ):
        return (i, fail, typ, None, None)

    def tx(i, amt, failed):
        return (i, None, None, amt, failed)

    rows = [
        (0, _cust("a@example.com", "p0", "d0", "ip1", "b1"),
         [o("o1", 10.0, "fulfilled", "s1"), o("o2", 30.0, "failed", "s2")],
         [pm("m1", False, "card"), pm("m2", True, "paypal")],
         [tx("t1", 10.0, False), tx("t2", 30.0, True)], True),
        (1, _cust("a@example.com", "p1", "d0", "ip2", "b2"),
         [o("o3", 50.0, "pending", "s1")], [pm("m3", False, "bitcoin")],
         [tx("t3", 50.0, False)], True),
        (2, _cust("b@example.com", "p2", "d2", "ip3", "b1"), [], [], [], False),
        (3, _cust("c@example.com", "p2", "d3", "ip4", None), None, None, None, False),
        (4, _cust("d@example.com", "p4", "d4", "ip5", "b4"), [o("o4", 20.0, "failed", "s3")],
         [pm("m4", True, "apple pay"), pm("m4", True, "apple pay")],
         [tx("t4", 20.0, True), tx("t5", 25.0, True)], False),
        (5, _cust("e@invalid", "p5", "d5", "ip5", None),
         [o("o5", float("nan"), "Failed", None), o("o6", 7.5, "fulfilled", "s4")],
         [pm("m5", None, "voucher")], None, None),
        (6, _cust(None, "p6", "d6", "ip6", "b4"), [o("o7", 1.0, "failed", "s9")], None, None, True),
    ]
    return spark.createDataFrame(rows, ACCOUNT_RECORD_TYPE)


EXPECTED = {
    # account: the 19 features in model order
    0: [2, 1, 3, 30.0, 1, 1 / 3, 2, 1, 0, 1, 1, 3, 3, 1, 1 / 3, 3, 30.0, 1, 1 / 3],
    1: [2, 0, 3, 30.0, 1, 1 / 3, 2, 1, 0, 1, 1, 3, 3, 1, 1 / 3, 3, 30.0, 1, 1 / 3],
    2: [1, 1, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0.0, 0, 0.0],
    3: [1, 0, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0.0, 0, 0.0],
    4: [1, 1, 1, 20.0, 1, 1.0, 1, 0, 1, 0, 0, 1, 1, 2, 2.0, 2, 22.5, 2, 1.0],
    5: [1, 0, 2, 7.5, 0, 0.0, 1, 0, 0, 0, 0, 1, 1, 0, 0.0, 0, 0.0, 0, 0.0],
}


def test_edge_records_give_hand_worked_features(spark):
    fm = features.feature_matrix(edge_records(spark))
    got = {r["account_id"]: r for r in fm.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5]  # the NULL email gets no row
    for acct, want in EXPECTED.items():
        assert [got[acct][f] for f in FEATURES] == pytest.approx(want), acct
    assert got[5]["fraudulent"] is None
    assert got[0]["fraudulent"] == 1 and got[2]["fraudulent"] == 0


def test_feature_matrix_laws(spark, mid_dir):
    fm = catalog.feature_matrix(spark, mid_dir).cache()
    assert fm.where(F.greatest(*[F.col(f).isNull().cast("int") for f in FEATURES]) == 1).count() == 0
    for c in ["FailedOrderRatio", "FailedTransactionFraction"]:
        assert fm.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    pooled = [f for f in FEATURES if f != "IsBillingAddressShared"]
    per_email = fm.groupBy("customerEmail").agg(
        *[F.countDistinct(f).alias(f) for f in pooled]
    )
    assert per_email.where(F.greatest(*[F.col(f) for f in pooled]) > 1).count() == 0
    assert fm.select("account_id").distinct().count() == fm.count()


def test_pooling_ignores_other_emails(spark):
    base = edge_records(spark)
    extra = spark.createDataFrame(
        [(9, _cust("z@example.com", bill="b2"), None, None, None, False)], ACCOUNT_RECORD_TYPE
    )
    before = {r["account_id"]: r for r in features.feature_matrix(base).collect()}
    after = {r["account_id"]: r for r in features.feature_matrix(base.unionByName(extra)).collect()}
    for acct, row in before.items():
        for f in FEATURES:
            if f != "IsBillingAddressShared":
                assert after[acct][f] == row[f]
    assert after[1]["IsBillingAddressShared"] == 1 and before[1]["IsBillingAddressShared"] == 0
