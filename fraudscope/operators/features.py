"""Per-account model features.

Features 3 to 19 are pooled per email: every record with exactly the same
email (case and spaces count) contributes its child rows, and every account
with that email gets the same values.  Feature 1 counts the accounts on the
email, and feature 2 flags a billing address that occurs on another record.

Plan shape.  All pooled features come from one two-level aggregation:

1. Each child element becomes an *event* ``(email, kind, value, amount, failed)``.
   ``value`` is the string whose distinct count a feature needs (shipping
   address, payment method ID, payment method type), NULL otherwise.
2. ``groupBy(email, kind, value)`` sums counts, amounts and failures.  Each
   output row is one distinct value, so distinct counts become plain counts.
3. ``groupBy(email)`` folds the kinds into the 17 pooled columns.

Both steps aggregate partially before their shuffle, so a mailbox holding a
large share of all records is reduced map-side and never lands whole in one
task.  The per-email result is then joined back to the accounts on email; the
billing flag comes from ``groupBy(address).count()`` joined on the address.
Neither aggregate is broadcast by hint, since both grow with the data;
adaptive execution turns a join into a broadcast only when the measured size
allows, and splits skewed partitions of the account side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import flag, nan_to_null, ratio_or_zero
from fraudscope.schema import (
    EMAIL,
    FAILED_ORDER_STATE,
    FEATURES,
    LABEL,
    PAYMENT_TYPE_FLAGS,
)

# Event kinds of the pooled aggregation.
ACCOUNT, ORDER, METHOD_ID, METHOD_TYPE, TRANSACTION = 0, 1, 2, 3, 4

ORDER_FEATURES = [
    "TotalOrders",
    "AverageOrderAmount",
    "FailedOrders",
    "FailedOrderRatio",
    "UniqueShippingAddresses",
]
PAYMENT_METHOD_FEATURES = [
    "HasCard",
    "HasApplePay",
    "HasPaypal",
    "HasBitcoin",
    "UniquePaymentMethodTypes",
    "NumberOfUniquePaymentMethods",
    "PaymentRegistrationFailures",
    "FailureRatio",
]
TRANSACTION_FEATURES = [
    "NumberOfTransactions",
    "AverageTransactionAmount",
    "NumberOfFailedTransactions",
    "FailedTransactionFraction",
]
GROUPS = {
    "orders": ORDER_FEATURES,
    "payment_methods": PAYMENT_METHOD_FEATURES,
    "transactions": TRANSACTION_FEATURES,
}


def _emailed(records: DataFrame) -> DataFrame:
    """Records that carry an email; a NULL email joins no pool and gets no row."""
    return records.withColumn(EMAIL, F.col(f"customer.{EMAIL}")).where(F.col(EMAIL).isNotNull())


def _event(kind: int, value=None, amount=None, failed=None) -> list:
    none = F.lit(None)
    return [
        F.col(EMAIL),
        F.lit(kind).alias("kind"),
        (value if value is not None else none).cast("string").alias("value"),
        (amount if amount is not None else none).cast("double").alias("amount"),
        (failed if failed is not None else none).cast("int").alias("failed"),
    ]


def _unzip(array: str, *fields: str) -> F.Column:
    """Unnests only the named fields of an array of structs.

    Zipping the per-field arrays (rather than unnesting the whole struct) lets
    the Parquet scan read just those nested columns.
    """
    return F.inline(F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in fields]))


def _events(records: DataFrame, groups: set[str]) -> DataFrame:
    """Union of one event per account and one per child element of the chosen groups."""
    base = _emailed(records)
    parts = [base.select(*_event(ACCOUNT))]
    if "orders" in groups:
        o = base.select(EMAIL, _unzip("orders", "orderShippingAddress", "orderAmount", "orderState"))
        parts.append(
            o.select(
                *_event(
                    ORDER,
                    value=F.col("orderShippingAddress"),
                    amount=nan_to_null("orderAmount"),
                    failed=F.coalesce(F.col("orderState") == FAILED_ORDER_STATE, F.lit(False)),
                )
            )
        )
    if "payment_methods" in groups:
        p = base.select(
            EMAIL, _unzip("paymentMethods", "paymentMethodId", "paymentMethodRegistrationFailure")
        )
        parts.append(
            p.select(
                *_event(
                    METHOD_ID,
                    value=F.col("paymentMethodId"),
                    failed=F.coalesce(F.col("paymentMethodRegistrationFailure"), F.lit(False)),
                )
            )
        )
        types = base.select(EMAIL, F.explode("paymentMethods.paymentMethodType").alias("type"))
        parts.append(types.select(*_event(METHOD_TYPE, value=F.col("type"))))
    if "transactions" in groups:
        t = base.select(EMAIL, _unzip("transactions", "transactionAmount", "transactionFailed"))
        parts.append(
            t.select(
                *_event(
                    TRANSACTION,
                    amount=nan_to_null("transactionAmount"),
                    failed=F.coalesce(F.col("transactionFailed"), F.lit(False)),
                )
            )
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events


def _sum_where(kind: int, c: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(c))), F.lit(0)).cast("bigint")


def _count_values(kind: int) -> F.Column:
    return F.count(F.when(F.col("kind") == kind, F.col("value"))).cast("bigint")


def pooled_values(records: DataFrame, groups: set[str] | None = None) -> DataFrame:
    """First aggregation level: (email, kind, value) with row count, amount sum and
    count, and failures."""
    groups = set(GROUPS) if groups is None else set(groups)
    return (
        _events(records, groups)
        .groupBy(EMAIL, "kind", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_n"),
            F.sum("failed").alias("failed"),
        )
    )


def email_features(records: DataFrame, groups: set[str] | None = None) -> DataFrame:
    """One row per distinct non-null email: EmailCount and the pooled features.

    ``groups`` limits the child tables aggregated (``orders``,
    ``payment_methods``, ``transactions``); by default all three.
    """
    groups = set(GROUPS) if groups is None else set(groups)
    return fold_pooled_values(pooled_values(records, groups), groups)


def fold_pooled_values(values: DataFrame, groups: set[str] | None = None) -> DataFrame:
    """Second aggregation level: first-level rows to one row of features per email."""
    return features_of_sums(pooled_sums(values, groups), groups)


def pooled_sums(values: DataFrame, groups: set[str] | None = None) -> DataFrame:
    """Per email the counts and sums that its features are made of.

    The columns named in PAYMENT_TYPE_FLAGS are flags.  All others add up over parts of an
    email's records, if a value that an earlier part had is null in later ones.
    """
    groups = set(GROUPS) if groups is None else set(groups)
    aggs = [_sum_where(ACCOUNT, "n").alias("EmailCount")]
    if "orders" in groups:
        aggs += [
            _sum_where(ORDER, "n").alias("TotalOrders"),
            F.sum(F.when(F.col("kind") == ORDER, F.col("amount_sum"))).alias("_o_amount"),
            _sum_where(ORDER, "amount_n").alias("_o_amount_n"),
            _sum_where(ORDER, "failed").alias("FailedOrders"),
            _count_values(ORDER).alias("UniqueShippingAddresses"),
        ]
    if "payment_methods" in groups:
        aggs += [
            F.max(
                F.when((F.col("kind") == METHOD_TYPE) & (F.col("value") == t), 1).otherwise(0)
            ).alias(name)
            for name, t in PAYMENT_TYPE_FLAGS.items()
        ]
        aggs += [
            _count_values(METHOD_TYPE).alias("UniquePaymentMethodTypes"),
            _count_values(METHOD_ID).alias("NumberOfUniquePaymentMethods"),
            _sum_where(METHOD_ID, "failed").alias("PaymentRegistrationFailures"),
        ]
    if "transactions" in groups:
        aggs += [
            _sum_where(TRANSACTION, "n").alias("NumberOfTransactions"),
            F.sum(F.when(F.col("kind") == TRANSACTION, F.col("amount_sum"))).alias("_t_amount"),
            _sum_where(TRANSACTION, "amount_n").alias("_t_amount_n"),
            _sum_where(TRANSACTION, "failed").alias("NumberOfFailedTransactions"),
        ]
    return values.groupBy(EMAIL).agg(*aggs)


def features_of_sums(pooled: DataFrame, groups: set[str] | None = None) -> DataFrame:
    """One row of features per email from its ``pooled_sums``."""
    groups = set(GROUPS) if groups is None else set(groups)
    out = [F.col(EMAIL), F.col("EmailCount")]
    if "orders" in groups:
        out += [
            F.col("TotalOrders"),
            ratio_or_zero("_o_amount", "_o_amount_n").alias("AverageOrderAmount"),
            F.col("FailedOrders"),
            ratio_or_zero("FailedOrders", "TotalOrders").alias("FailedOrderRatio"),
            F.col("UniqueShippingAddresses"),
        ]
    if "payment_methods" in groups:
        out += [F.col(name).cast("int").alias(name) for name in PAYMENT_TYPE_FLAGS]
        out += [
            F.col("UniquePaymentMethodTypes"),
            F.col("NumberOfUniquePaymentMethods"),
            F.col("PaymentRegistrationFailures"),
            ratio_or_zero("PaymentRegistrationFailures", "NumberOfUniquePaymentMethods").alias(
                "FailureRatio"
            ),
        ]
    if "transactions" in groups:
        out += [
            F.col("NumberOfTransactions"),
            ratio_or_zero("_t_amount", "_t_amount_n").alias("AverageTransactionAmount"),
            F.col("NumberOfFailedTransactions"),
            ratio_or_zero("NumberOfFailedTransactions", "NumberOfTransactions").alias(
                "FailedTransactionFraction"
            ),
        ]
    return pooled.select(*out)


def billing_address_sharing(records: DataFrame) -> DataFrame:
    """Billing addresses held by two or more records of the whole table.

    Counts every record, whatever its email; a NULL address is never shared.
    """
    addr = F.col("customer.customerBillingAddress")
    return (
        records.where(addr.isNotNull())
        .groupBy(addr.alias("customerBillingAddress"))
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > 1)
        .select("customerBillingAddress", F.lit(1).alias("IsBillingAddressShared"))
    )


def _accounts(records: DataFrame, with_label: bool) -> DataFrame:
    cols = [
        "account_id",
        F.col(EMAIL),
        F.col("customer.customerBillingAddress").alias("customerBillingAddress"),
    ]
    if with_label:
        label = F.col(LABEL) if LABEL in records.columns else F.lit(None)
        cols.append(flag(label.cast("boolean")).alias(LABEL))
    return _emailed(records).select(*cols)


def _with_billing_flag(accounts: DataFrame, records: DataFrame) -> DataFrame:
    shared = billing_address_sharing(records)
    return accounts.join(shared, "customerBillingAddress", "left").withColumn(
        "IsBillingAddressShared", F.coalesce(F.col("IsBillingAddressShared"), F.lit(0))
    )


def email_count(records: DataFrame) -> DataFrame:
    """account_id, customerEmail and the number of records with exactly that email."""
    counts = email_features(records, groups=set())
    return _emailed(records).select("account_id", EMAIL).join(counts, EMAIL, "left").select(
        "account_id", EMAIL, "EmailCount"
    )


def shared_billing_address(records: DataFrame) -> DataFrame:
    """account_id, billing address and whether another record holds the same address."""
    accounts = _accounts(records, with_label=False)
    return _with_billing_flag(accounts, records).select(
        "account_id", "customerBillingAddress", F.col("IsBillingAddressShared").cast("int")
    )


def customer_features(records: DataFrame) -> DataFrame:
    """account_id, email, label, EmailCount and IsBillingAddressShared."""
    counts = email_features(records, groups=set())
    accounts = _with_billing_flag(_accounts(records, with_label=True), records)
    return accounts.join(counts, EMAIL, "left").select(
        "account_id", EMAIL, LABEL, "EmailCount", F.col("IsBillingAddressShared").cast("int")
    )


def group_features(records: DataFrame, group: str) -> DataFrame:
    """account_id, email and the pooled features of one child table."""
    pooled = email_features(records, groups={group})
    accounts = _emailed(records).select("account_id", EMAIL)
    return accounts.join(pooled, EMAIL, "left").select("account_id", EMAIL, *GROUPS[group])


def order_features(records: DataFrame) -> DataFrame:
    return group_features(records, "orders")


def payment_method_features(records: DataFrame) -> DataFrame:
    return group_features(records, "payment_methods")


def transaction_features(records: DataFrame) -> DataFrame:
    return group_features(records, "transactions")


def feature_matrix(records: DataFrame, with_label: bool = True) -> DataFrame:
    """One row per record with an email: account_id, email, [label], the 19 features.

    All features are computed over ``records`` alone, so a scoring batch is
    pooled within itself.  No feature is NULL; the label is 0, 1 or NULL.
    """
    pooled = email_features(records)
    accounts = _with_billing_flag(_accounts(records, with_label=with_label), records)
    head = ["account_id", EMAIL] + ([LABEL] if with_label else [])
    return accounts.join(pooled, EMAIL, "left").select(
        *head, *[F.col(c) for c in FEATURES]
    ).withColumn("IsBillingAddressShared", F.col("IsBillingAddressShared").cast("int"))


# Reference SQL (DuckDB) for the features.  ``{table}`` is the record table's
# view name; the label column is optional, so the pooled part never reads it.
_POOLED_SQL = """
WITH acc AS (
  SELECT account_id, customer.customerEmail AS customerEmail,
         customer.customerBillingAddress AS bill, orders, paymentMethods, transactions
  FROM {table}),
em AS (SELECT customerEmail, count(*) AS EmailCount FROM acc
       WHERE customerEmail IS NOT NULL GROUP BY customerEmail),
o AS (SELECT customerEmail, count(*) AS TotalOrders,
             avg(CASE WHEN isnan(x.orderAmount) THEN NULL ELSE x.orderAmount END) AS amt,
             count(*) FILTER (WHERE x.orderState = 'failed') AS FailedOrders,
             count(DISTINCT x.orderShippingAddress) AS UniqueShippingAddresses
      FROM (SELECT customerEmail, unnest(orders) AS x FROM acc WHERE customerEmail IS NOT NULL)
      GROUP BY customerEmail),
p AS (SELECT customerEmail,
             coalesce(bool_or(x.paymentMethodType = 'card'), false)::INT AS HasCard,
             coalesce(bool_or(x.paymentMethodType = 'apple pay'), false)::INT AS HasApplePay,
             coalesce(bool_or(x.paymentMethodType = 'paypal'), false)::INT AS HasPaypal,
             coalesce(bool_or(x.paymentMethodType = 'bitcoin'), false)::INT AS HasBitcoin,
             count(DISTINCT x.paymentMethodType) AS UniquePaymentMethodTypes,
             count(DISTINCT x.paymentMethodId) AS NumberOfUniquePaymentMethods,
             count(*) FILTER (WHERE x.paymentMethodRegistrationFailure) AS PaymentRegistrationFailures
      FROM (SELECT customerEmail, unnest(paymentMethods) AS x FROM acc WHERE customerEmail IS NOT NULL)
      GROUP BY customerEmail),
t AS (SELECT customerEmail, count(*) AS NumberOfTransactions,
             avg(CASE WHEN isnan(x.transactionAmount) THEN NULL ELSE x.transactionAmount END) AS amt,
             count(*) FILTER (WHERE x.transactionFailed) AS NumberOfFailedTransactions
      FROM (SELECT customerEmail, unnest(transactions) AS x FROM acc WHERE customerEmail IS NOT NULL)
      GROUP BY customerEmail),
pooled AS (
  SELECT em.customerEmail, em.EmailCount,
         coalesce(o.TotalOrders, 0) AS TotalOrders,
         coalesce(o.amt, 0)::DOUBLE AS AverageOrderAmount,
         coalesce(o.FailedOrders, 0) AS FailedOrders,
         CASE WHEN coalesce(o.TotalOrders, 0) = 0 THEN 0.0
              ELSE o.FailedOrders / o.TotalOrders END AS FailedOrderRatio,
         coalesce(o.UniqueShippingAddresses, 0) AS UniqueShippingAddresses,
         coalesce(p.HasCard, 0) AS HasCard, coalesce(p.HasApplePay, 0) AS HasApplePay,
         coalesce(p.HasPaypal, 0) AS HasPaypal, coalesce(p.HasBitcoin, 0) AS HasBitcoin,
         coalesce(p.UniquePaymentMethodTypes, 0) AS UniquePaymentMethodTypes,
         coalesce(p.NumberOfUniquePaymentMethods, 0) AS NumberOfUniquePaymentMethods,
         coalesce(p.PaymentRegistrationFailures, 0) AS PaymentRegistrationFailures,
         CASE WHEN coalesce(p.NumberOfUniquePaymentMethods, 0) = 0 THEN 0.0
              ELSE p.PaymentRegistrationFailures / p.NumberOfUniquePaymentMethods END AS FailureRatio,
         coalesce(t.NumberOfTransactions, 0) AS NumberOfTransactions,
         coalesce(t.amt, 0)::DOUBLE AS AverageTransactionAmount,
         coalesce(t.NumberOfFailedTransactions, 0) AS NumberOfFailedTransactions,
         CASE WHEN coalesce(t.NumberOfTransactions, 0) = 0 THEN 0.0
              ELSE t.NumberOfFailedTransactions / t.NumberOfTransactions END AS FailedTransactionFraction
  FROM em LEFT JOIN o USING (customerEmail) LEFT JOIN p USING (customerEmail)
          LEFT JOIN t USING (customerEmail)),
shared_bill AS (SELECT bill FROM acc WHERE bill IS NOT NULL GROUP BY bill HAVING count(*) > 1),
accounts AS (
  SELECT acc.account_id, acc.customerEmail, acc.bill AS customerBillingAddress,
         CASE WHEN s.bill IS NULL THEN 0 ELSE 1 END AS IsBillingAddressShared
  FROM acc LEFT JOIN shared_bill s ON acc.bill = s.bill
  WHERE acc.customerEmail IS NOT NULL)
"""

_FEATURE_LIST_SQL = """
       p.EmailCount, a.IsBillingAddressShared, p.TotalOrders, p.AverageOrderAmount, p.FailedOrders,
       p.FailedOrderRatio, p.UniqueShippingAddresses, p.HasCard, p.HasApplePay, p.HasPaypal,
       p.HasBitcoin, p.UniquePaymentMethodTypes, p.NumberOfUniquePaymentMethods,
       p.PaymentRegistrationFailures, p.FailureRatio, p.NumberOfTransactions,
       p.AverageTransactionAmount, p.NumberOfFailedTransactions, p.FailedTransactionFraction"""

FEATURE_MATRIX_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, r.fraudulent::INT AS fraudulent,"""
    + _FEATURE_LIST_SQL
    + """
FROM accounts a JOIN pooled p USING (customerEmail)
JOIN account_records r ON r.account_id = a.account_id
"""
)

SCORING_FEATURE_MATRIX_SQL = (
    _POOLED_SQL.format(table="scoring_records")
    + """
SELECT a.account_id, a.customerEmail,"""
    + _FEATURE_LIST_SQL
    + """
FROM accounts a JOIN pooled p USING (customerEmail)
"""
)

EMAIL_FEATURES_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT * FROM pooled
"""
)

EMAIL_COUNT_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, p.EmailCount
FROM accounts a JOIN pooled p USING (customerEmail)
"""
)

SHARED_BILLING_ADDRESS_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT account_id, customerBillingAddress, IsBillingAddressShared FROM accounts
"""
)

CUSTOMER_FEATURES_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, r.fraudulent::INT AS fraudulent, p.EmailCount,
       a.IsBillingAddressShared
FROM accounts a JOIN pooled p USING (customerEmail)
JOIN account_records r ON r.account_id = a.account_id
"""
)

ORDER_FEATURES_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, p.TotalOrders, p.AverageOrderAmount, p.FailedOrders,
       p.FailedOrderRatio, p.UniqueShippingAddresses
FROM accounts a JOIN pooled p USING (customerEmail)
"""
)

PAYMENT_METHOD_FEATURES_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, p.HasCard, p.HasApplePay, p.HasPaypal, p.HasBitcoin,
       p.UniquePaymentMethodTypes, p.NumberOfUniquePaymentMethods,
       p.PaymentRegistrationFailures, p.FailureRatio
FROM accounts a JOIN pooled p USING (customerEmail)
"""
)

TRANSACTION_FEATURES_SQL = (
    _POOLED_SQL.format(table="account_records")
    + """
SELECT a.account_id, a.customerEmail, p.NumberOfTransactions, p.AverageTransactionAmount,
       p.NumberOfFailedTransactions, p.FailedTransactionFraction
FROM accounts a JOIN pooled p USING (customerEmail)
"""
)
