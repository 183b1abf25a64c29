"""Flatten nested account records into four flat tables.

Each child table carries its parent's account_id and email, so later jobs can
group children by either.  Unnesting uses ``inline`` (not ``inline_outer``):
a null, absent or empty array yields no rows.  Values are kept as stored; the
only change is that NaN amounts become NULL, so that means skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null
from fraudscope.schema import EMAIL, LABEL

CUSTOMER_COLUMNS = [
    "account_id",
    "customerEmail",
    "customerPhone",
    "customerDevice",
    "customerIPAddress",
    "customerBillingAddress",
    "fraudulent",
]
ORDER_COLUMNS = ["account_id", "orderId", "orderAmount", "orderState", "orderShippingAddress", EMAIL]
PAYMENT_METHOD_COLUMNS = [
    "account_id",
    "paymentMethodId",
    "paymentMethodRegistrationFailure",
    "paymentMethodType",
    "paymentMethodProvider",
    "paymentMethodIssuer",
    EMAIL,
]
TRANSACTION_COLUMNS = [
    "account_id",
    "transactionId",
    "orderId",
    "paymentMethodId",
    "transactionAmount",
    "transactionFailed",
    EMAIL,
]


def _with_label(records: DataFrame) -> DataFrame:
    """Unlabelled batches get a NULL label so one code path serves both."""
    if LABEL in records.columns:
        return records
    return records.withColumn(LABEL, F.lit(None).cast("boolean"))


def flatten_customers(records: DataFrame) -> DataFrame:
    """One row per record: account_id, the five customer fields and the label."""
    return _with_label(records).select(
        "account_id",
        *[F.col(f"customer.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:-1]],
        F.col(LABEL).cast("boolean").alias(LABEL),
    )


def _unnest(records: DataFrame, array: str, fields: list[str]) -> DataFrame:
    return records.select(
        "account_id",
        F.col(f"customer.{EMAIL}").alias(EMAIL),
        F.inline(array),
    ).select(*fields)


def flatten_orders(records: DataFrame) -> DataFrame:
    """One row per order element, stamped with its parent's account_id and email."""
    rows = _unnest(records, "orders", ORDER_COLUMNS)
    return rows.withColumn("orderAmount", nan_to_null("orderAmount")).select(*ORDER_COLUMNS)


def flatten_payment_methods(records: DataFrame) -> DataFrame:
    """One row per payment method element, stamped with its parent's account_id and email."""
    return _unnest(records, "paymentMethods", PAYMENT_METHOD_COLUMNS)


def flatten_transactions(records: DataFrame) -> DataFrame:
    """One row per transaction element, stamped with its parent's account_id and email.

    A transaction's order and payment method IDs are copied, never resolved.
    """
    rows = _unnest(records, "transactions", TRANSACTION_COLUMNS)
    return rows.withColumn("transactionAmount", nan_to_null("transactionAmount")).select(
        *TRANSACTION_COLUMNS
    )


def flat_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The four flat tables by their report names."""
    return {
        "Orders": flatten_orders(records),
        "Payment_Methods": flatten_payment_methods(records),
        "Transactions": flatten_transactions(records),
        "Customers": flatten_customers(records),
    }


# Reference SQL (DuckDB) for the four flat tables over the account_records view.
FLATTEN_CUSTOMERS_SQL = """
SELECT account_id,
       customer.customerEmail AS customerEmail,
       customer.customerPhone AS customerPhone,
       customer.customerDevice AS customerDevice,
       customer.customerIPAddress AS customerIPAddress,
       customer.customerBillingAddress AS customerBillingAddress,
       fraudulent
FROM account_records
"""

FLATTEN_ORDERS_SQL = """
SELECT account_id, o.orderId AS orderId,
       CASE WHEN isnan(o.orderAmount) THEN NULL ELSE o.orderAmount END AS orderAmount,
       o.orderState AS orderState, o.orderShippingAddress AS orderShippingAddress,
       customerEmail
FROM (SELECT account_id, customer.customerEmail AS customerEmail, unnest(orders) AS o
      FROM account_records)
"""

FLATTEN_PAYMENT_METHODS_SQL = """
SELECT account_id, p.paymentMethodId AS paymentMethodId,
       p.paymentMethodRegistrationFailure AS paymentMethodRegistrationFailure,
       p.paymentMethodType AS paymentMethodType, p.paymentMethodProvider AS paymentMethodProvider,
       p.paymentMethodIssuer AS paymentMethodIssuer, customerEmail
FROM (SELECT account_id, customer.customerEmail AS customerEmail, unnest(paymentMethods) AS p
      FROM account_records)
"""

FLATTEN_TRANSACTIONS_SQL = """
SELECT account_id, t.transactionId AS transactionId, t.orderId AS orderId,
       t.paymentMethodId AS paymentMethodId,
       CASE WHEN isnan(t.transactionAmount) THEN NULL ELSE t.transactionAmount END AS transactionAmount,
       t.transactionFailed AS transactionFailed, customerEmail
FROM (SELECT account_id, customer.customerEmail AS customerEmail, unnest(transactions) AS t
      FROM account_records)
"""
