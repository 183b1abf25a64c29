"""Data-quality reports on labelled records: exact copies, rule breaks,
dangling transaction references and emails whose accounts disagree on the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.schema import EMAIL, LABEL

CONTENT_COLUMNS = ["customer", "orders", "paymentMethods", "transactions", LABEL]


def repeated_records(records: DataFrame) -> DataFrame:
    """Groups of two or more records whose whole content, bar account_id, is equal.

    Two passes keep the shuffle small: a 64-bit hash of the content finds
    candidate groups while moving only (hash, account_id); the few candidates
    are then grouped on their full content, which makes the result exact
    despite hash collisions.  Grouping treats NULL as equal to NULL and NaN
    as equal to NaN, and tells a NULL array from an empty one.
    """
    content = [c for c in CONTENT_COLUMNS if c in records.columns]
    hashed = records.withColumn("_content_hash", F.xxhash64(*content))
    candidates = (
        hashed.groupBy("_content_hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("_content_hash")
    )
    return (
        hashed.join(candidates, "_content_hash", "left_semi")
        .groupBy("_content_hash", *content)
        .agg(
            F.min("account_id").alias("first_account_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.sort_array(F.collect_list("account_id")).alias("account_ids"),
        )
        .where(F.col("n_copies") >= 2)
        .select("first_account_id", "n_copies", "account_ids")
    )


def _has_nan(array: str, field: str) -> Column:
    return F.coalesce(F.exists(F.col(array), lambda x: F.isnan(x[field])), F.lit(False))


def _repeats_id(array: str, field: str) -> Column:
    ids = F.filter(F.col(f"{array}.{field}"), lambda x: x.isNotNull())
    return F.coalesce(F.size(ids) > F.size(F.array_distinct(ids)), F.lit(False))


# Rule name and the condition that breaks it, per record.
def validation_rules() -> dict[str, Column]:
    return {
        "null_email": F.col(f"customer.{EMAIL}").isNull(),
        "null_label": F.col(LABEL).isNull(),
        "nan_amount": _has_nan("orders", "orderAmount") | _has_nan("transactions", "transactionAmount"),
        "repeated_payment_method_id": _repeats_id("paymentMethods", "paymentMethodId"),
    }


def validate_records(records: DataFrame) -> DataFrame:
    """One row per (account_id, rule) a record breaks; records breaking none give no row.

    Each record is checked on its own, so this is a map-only job.
    """
    broken = F.array(
        *[F.when(cond, F.lit(name)) for name, cond in validation_rules().items()]
    )
    return records.select(
        "account_id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")
    )


def orphan_transaction_refs(records: DataFrame) -> DataFrame:
    """Transactions pointing at an order or payment method their own record lacks.

    Matching is within the record only, so no shuffle is needed.
    """
    tx = records.select(
        "account_id",
        F.coalesce(F.col("orders.orderId"), F.array()).alias("_order_ids"),
        F.coalesce(F.col("paymentMethods.paymentMethodId"), F.array()).alias("_method_ids"),
        F.inline(
            F.arrays_zip(
                F.col("transactions.transactionId").alias("transactionId"),
                F.col("transactions.orderId").alias("orderId"),
                F.col("transactions.paymentMethodId").alias("paymentMethodId"),
            )
        ),
    )

    def dangling(ref: str, ids: str, kind: str) -> DataFrame:
        found = F.coalesce(F.array_contains(F.col(ids), F.col(ref)), F.lit(False))
        return tx.where(F.col(ref).isNotNull() & ~found).select(
            "account_id",
            "transactionId",
            F.lit(kind).alias("ref_kind"),
            F.col(ref).alias("ref_value"),
        )

    return dangling("orderId", "_order_ids", "order").unionByName(
        dangling("paymentMethodId", "_method_ids", "payment_method")
    )


def mixed_label_emails(records: DataFrame) -> DataFrame:
    """Emails held by both fraudulent and legitimate labelled records."""
    email = F.col(f"customer.{EMAIL}")
    return (
        records.where(email.isNotNull() & F.col(LABEL).isNotNull())
        .groupBy(email.alias(EMAIL))
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.count_if(F.col(LABEL)).alias("n_fraudulent"),
        )
        .where((F.col("n_fraudulent") > 0) & (F.col("n_fraudulent") < F.col("n_accounts")))
    )


# Reference SQL (DuckDB).
REPEATED_RECORDS_SQL = """
SELECT min(account_id) AS first_account_id, count(*) AS n_copies,
       list_sort(list(account_id)) AS account_ids
FROM account_records
GROUP BY customer, orders, paymentMethods, transactions, fraudulent
HAVING count(*) >= 2
"""

VALIDATE_RECORDS_SQL = """
SELECT account_id, 'null_email' AS rule FROM account_records WHERE customer.customerEmail IS NULL
UNION ALL
SELECT account_id, 'null_label' FROM account_records WHERE fraudulent IS NULL
UNION ALL
SELECT account_id, 'nan_amount' FROM account_records
WHERE coalesce(list_bool_or(list_transform(orders, lambda x: isnan(x.orderAmount))), false)
   OR coalesce(list_bool_or(list_transform(transactions, lambda x: isnan(x.transactionAmount))), false)
UNION ALL
SELECT account_id, 'repeated_payment_method_id' FROM account_records
WHERE len(list_filter(list_transform(paymentMethods, lambda x: x.paymentMethodId), lambda x: x IS NOT NULL))
    > len(list_distinct(list_transform(paymentMethods, lambda x: x.paymentMethodId)))
"""

ORPHAN_TRANSACTION_REFS_SQL = """
WITH tx AS (
  SELECT account_id,
         coalesce(list_transform(orders, lambda x: x.orderId), []) AS order_ids,
         coalesce(list_transform(paymentMethods, lambda x: x.paymentMethodId), []) AS method_ids,
         unnest(transactions) AS t
  FROM account_records)
SELECT account_id, t.transactionId AS transactionId, 'order' AS ref_kind, t.orderId AS ref_value
FROM tx WHERE t.orderId IS NOT NULL AND NOT list_contains(order_ids, t.orderId)
UNION ALL
SELECT account_id, t.transactionId, 'payment_method', t.paymentMethodId
FROM tx WHERE t.paymentMethodId IS NOT NULL AND NOT list_contains(method_ids, t.paymentMethodId)
"""

MIXED_LABEL_EMAILS_SQL = """
SELECT customer.customerEmail AS customerEmail, count(*) AS n_accounts,
       count(*) FILTER (WHERE fraudulent) AS n_fraudulent
FROM account_records
WHERE customer.customerEmail IS NOT NULL AND fraudulent IS NOT NULL
GROUP BY customer.customerEmail
HAVING count(*) FILTER (WHERE fraudulent) > 0 AND count(*) FILTER (WHERE NOT fraudulent) > 0
"""
