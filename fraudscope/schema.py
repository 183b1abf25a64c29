"""Column names, record schema and feature list shared by every job.

An account record is one customer with three nested arrays (orders, payment
methods, transactions) and, when labelled, a fraud flag.  The model works on
19 numeric features derived per account; their order below is the model's
input order and must not change between training and scoring.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_TYPE = T.StructType(
    [
        T.StructField("customerEmail", T.StringType()),
        T.StructField("customerPhone", T.StringType()),
        T.StructField("customerDevice", T.StringType()),
        T.StructField("customerIPAddress", T.StringType()),
        T.StructField("customerBillingAddress", T.StringType()),
    ]
)

ORDER_TYPE = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("orderAmount", T.DoubleType()),
        T.StructField("orderState", T.StringType()),
        T.StructField("orderShippingAddress", T.StringType()),
    ]
)

PAYMENT_METHOD_TYPE = T.StructType(
    [
        T.StructField("paymentMethodId", T.StringType()),
        T.StructField("paymentMethodRegistrationFailure", T.BooleanType()),
        T.StructField("paymentMethodType", T.StringType()),
        T.StructField("paymentMethodProvider", T.StringType()),
        T.StructField("paymentMethodIssuer", T.StringType()),
    ]
)

TRANSACTION_TYPE = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("orderId", T.StringType()),
        T.StructField("paymentMethodId", T.StringType()),
        T.StructField("transactionAmount", T.DoubleType()),
        T.StructField("transactionFailed", T.BooleanType()),
    ]
)

# The body of a delivered record: everything except the caller's account_id.
RECORD_BODY_TYPE = T.StructType(
    [
        T.StructField("customer", CUSTOMER_TYPE),
        T.StructField("orders", T.ArrayType(ORDER_TYPE)),
        T.StructField("paymentMethods", T.ArrayType(PAYMENT_METHOD_TYPE)),
        T.StructField("transactions", T.ArrayType(TRANSACTION_TYPE)),
        T.StructField("fraudulent", T.BooleanType()),
    ]
)

ACCOUNT_RECORD_TYPE = T.StructType(
    [T.StructField("account_id", T.LongType(), False)] + list(RECORD_BODY_TYPE.fields)
)

EMAIL = "customerEmail"
LABEL = "fraudulent"

# The five customer identifiers audited for sharing, by report name.
IDENTIFIERS = {
    "email": "customerEmail",
    "phone": "customerPhone",
    "device": "customerDevice",
    "ip_address": "customerIPAddress",
    "billing_address": "customerBillingAddress",
}

# The order state counted as a failure, compared exactly.
FAILED_ORDER_STATE = "failed"

# Payment method types that get their own presence flag, compared exactly.
PAYMENT_TYPE_FLAGS = {
    "HasCard": "card",
    "HasApplePay": "apple pay",
    "HasPaypal": "paypal",
    "HasBitcoin": "bitcoin",
}

# The 19 model features, in model input order.
FEATURES = [
    "EmailCount",
    "IsBillingAddressShared",
    "TotalOrders",
    "AverageOrderAmount",
    "FailedOrders",
    "FailedOrderRatio",
    "UniqueShippingAddresses",
    "HasCard",
    "HasApplePay",
    "HasPaypal",
    "HasBitcoin",
    "UniquePaymentMethodTypes",
    "NumberOfUniquePaymentMethods",
    "PaymentRegistrationFailures",
    "FailureRatio",
    "NumberOfTransactions",
    "AverageTransactionAmount",
    "NumberOfFailedTransactions",
    "FailedTransactionFraction",
]

# Spark SQL type of each feature column in the feature matrix.
FEATURE_TYPES = {
    "EmailCount": "bigint",
    "IsBillingAddressShared": "int",
    "TotalOrders": "bigint",
    "AverageOrderAmount": "double",
    "FailedOrders": "bigint",
    "FailedOrderRatio": "double",
    "UniqueShippingAddresses": "bigint",
    "HasCard": "int",
    "HasApplePay": "int",
    "HasPaypal": "int",
    "HasBitcoin": "int",
    "UniquePaymentMethodTypes": "bigint",
    "NumberOfUniquePaymentMethods": "bigint",
    "PaymentRegistrationFailures": "bigint",
    "FailureRatio": "double",
    "NumberOfTransactions": "bigint",
    "AverageTransactionAmount": "double",
    "NumberOfFailedTransactions": "bigint",
    "FailedTransactionFraction": "double",
}

# Features pooled per email (all but the per-account billing flag).
EMAIL_FEATURES = [f for f in FEATURES if f != "IsBillingAddressShared"]

VERDICT_FRAUD = "Fraudulent"
VERDICT_OK = "Not fraudulent"
