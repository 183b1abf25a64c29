"""Named queries over a data folder.

Each function takes a session and the folder holding the Parquet tables
(``account_records``, ``scoring_records``, ``record_feed``, ``prior_verdicts``)
and returns a DataFrame.  They are thin: reading the tables and calling the
operators, which hold the logic and take DataFrames.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import (
    delivery,
    features,
    flatten,
    identifiers,
    profile,
    quality,
    verdicts,
)
from fraudscope.model import forest, prepare
from fraudscope.plans import exploration, ingest, scoring, training, verdict_store
from fraudscope.schema import FEATURES
from fraudscope.session import fresh_shared_path, shared_path
from fraudscope.sources import feed, storage, tables


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer row per labelled record, identifiers and label as stored."""
    return flatten.flatten_customers(tables.account_records(spark, data_dir))


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of every labelled record, stamped with account_id and email."""
    return flatten.flatten_orders(tables.account_records(spark, data_dir))


def flatten_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods of every labelled record, stamped with account_id and email."""
    return flatten.flatten_payment_methods(tables.account_records(spark, data_dir))


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of every labelled record, stamped with account_id and email."""
    return flatten.flatten_transactions(tables.account_records(spark, data_dir))


def email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per exact email, attached to every account."""
    return features.email_count(tables.account_records(spark, data_dir))


def shared_billing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for billing addresses held by another record."""
    return features.shared_billing_address(tables.account_records(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the two identity features per account."""
    return features.customer_features(tables.account_records(spark, data_dir))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order features pooled per email, per account."""
    return features.order_features(tables.account_records(spark, data_dir))


def payment_method_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method features pooled per email, per account."""
    return features.payment_method_features(tables.account_records(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction features pooled per email, per account."""
    return features.transaction_features(tables.account_records(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-feature matrix of the labelled records, with the label."""
    return features.feature_matrix(tables.account_records(spark, data_dir))


def scoring_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-feature matrix of the scoring batch, pooled within that batch."""
    return features.feature_matrix(tables.scoring_records(spark, data_dir), with_label=False)


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled features at one row per distinct email."""
    return features.email_features(tables.account_records(spark, data_dir))


# Shared-identifier audits.


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing an identifier value with another record, NULL groups included."""
    return identifiers.duplicate_accounts(tables.account_records(spark, data_dir))


def shared_identifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders, values, shared values and largest group per identifier."""
    return identifiers.shared_identifier_summary(tables.account_records(spark, data_dir))


def top_shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most widely shared values of each identifier."""
    return identifiers.top_shared_identifiers(tables.account_records(spark, data_dir))


def account_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of accounts linked by any shared identifier."""
    return identifiers.account_link_components(tables.account_records(spark, data_dir))


def fraud_rate_by_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of sharing against non-sharing accounts, per identifier."""
    return identifiers.fraud_rate_by_sharing(tables.account_records(spark, data_dir))


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct values per identifier."""
    return identifiers.approx_distinct_identifiers(tables.account_records(spark, data_dir))


# Record quality.


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records repeating each other's whole content."""
    return quality.repeated_records(tables.account_records(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records breaking a rule the training job relies on."""
    return quality.validate_records(tables.account_records(spark, data_dir))


def orphan_transaction_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions pointing outside their own record."""
    return quality.orphan_transaction_refs(tables.account_records(spark, data_dir))


def mixed_label_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails whose accounts carry both labels."""
    return quality.mixed_label_emails(tables.account_records(spark, data_dir))


# Verdict history and evaluation of current verdicts.


def upsert_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all earlier runs into the stored current verdict table and returns it."""
    return verdict_store.upsert_runs(
        tables.prior_verdicts(spark, data_dir), fresh_shared_path(spark, "verdicts")
    )


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points where an email's verdict flipped between consecutive runs."""
    return verdicts.verdict_changes(tables.prior_verdicts(spark, data_dir))


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails per current verdict."""
    return verdicts.verdict_summary(verdicts.current_verdicts(tables.prior_verdicts(spark, data_dir)))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    current = verdicts.current_verdicts(tables.prior_verdicts(spark, data_dir))
    return verdicts.labelled_against_verdicts(tables.account_records(spark, data_dir), current)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdicts against known labels, four cells."""
    return verdicts.confusion_counts(_pairs(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled accounts whose current verdict matches the label."""
    return verdicts.accuracy(_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of current verdicts."""
    return verdicts.classification_report(_pairs(spark, data_dir))


# Feed delivery and ingestion.


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return delivery.redelivered_messages(tables.record_feed(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages first arriving more than an hour after sending."""
    return delivery.late_messages(tables.record_feed(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank messages that are not valid records, with the first problem."""
    return feed.ingest(tables.record_feed(spark, data_dir))[1]


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed record table and its quarantine; returns the records read back."""
    return ingest.ingest_feed(tables.record_feed(spark, data_dir), fresh_shared_path(spark, "ingest"))


def ingest_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental, restartable ingestion by arrival; returns the final record table."""
    return ingest.ingest_incrementally(
        tables.record_feed(spark, data_dir),
        fresh_shared_path(spark, "ingest-incremental"),
        window_seconds=30 * 86_400,
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict per-file read: files with a malformed line are rejected whole.

    The malformed lines of the rejected files are written to ``rejected-lines`` in the shared folder.
    """
    records, rejected = feed.strict_file_read(tables.record_feed(spark, data_dir))
    rejected.write.mode("overwrite").json(kept_path(spark, "rejected-lines", data_dir))
    return records


def file_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered files strict reading accepts; lists malformed lines as ``read_profiles`` does."""
    delivered = tables.record_feed(spark, data_dir)
    _, rejected = feed.strict_file_read(delivered)
    rejected.write.mode("overwrite").json(kept_path(spark, "rejected-lines", data_dir))
    return feed.file_acceptance(delivered)


def account_cluster_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and review rank of every cluster of linked accounts."""
    return identifiers.account_cluster_fraud_rates(tables.account_records(spark, data_dir))


def known_fraud_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts to be scored that share an identifier with a known fraudulent one."""
    return identifiers.known_fraud_links(tables.scoring_records(spark, data_dir), tables.account_records(spark, data_dir))


def email_normalisation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that differ only by case or surrounding white space."""
    return identifiers.email_normalisation_audit(
        tables.account_records(spark, data_dir), tables.scoring_records(spark, data_dir), tables.prior_verdicts(spark, data_dir)
    )


# Model preparation, training, scoring and evaluation.

def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored features of the labelled matrix, label unscaled."""
    return prepare.standardize(features.feature_matrix(tables.account_records(spark, data_dir)))


def separate_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and feature array of every labelled account."""
    return prepare.separate_xy(features.feature_matrix(tables.account_records(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seeded 80/20 split of the labelled accounts."""
    split = prepare.train_test_split(features.feature_matrix(tables.account_records(spark, data_dir)))
    return split.select("account_id", "subset")


def kept_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The same folder for every run over ``data_dir``, under the shared folder."""
    return shared_path(spark, name, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16])


def model_root(spark: SparkSession, data_dir: str, name: str = "models") -> str:
    """Where models trained on the account records of ``data_dir`` are kept.

    The folder belongs to this very state of the table: once the table is
    written anew, no earlier model is found, and none meets a split that it was not trained for.
    """
    state = storage.identity(spark, tables.table_path(data_dir, "account_records"))
    return kept_path(spark, name, f"{data_dir.rstrip('/')}#{state}")


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the labelled records and saves the model with its scaling."""
    return training.train_job(
        tables.account_records(spark, data_dir),
        model_root(spark, data_dir),
    )


def saved_model(spark: SparkSession, data_dir: str):
    """The model saved by ``train_job`` for ``data_dir``, training it first if needed."""
    return forest.load(saved_model_path(spark, data_dir))


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """The newest version of the model for ``data_dir``, training it first if needed."""
    root = model_root(spark, data_dir)
    return forest.saved_path(spark, root) or train_job(spark, data_dir).first()["model_path"]


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest size and training accuracy of the saved model."""
    records = tables.account_records(spark, data_dir)
    return training.forest_summary(records, saved_model(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance of each feature, least important first."""
    return training.feature_importances(spark, saved_model(spark, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells and per-class scores of the saved model on its holdout."""
    records = tables.account_records(spark, data_dir)
    return training.holdout_evaluation(records, saved_model(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation accuracy over 3 stratified folds at 5 sizes."""
    return training.learning_curve(
        tables.account_records(spark, data_dir)
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability and class for every scoring account."""
    return scoring.predict_accounts(saved_model(spark, data_dir), tables.scoring_records(spark, data_dir))


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict text for every scoring account."""
    return scoring.label_predictions(predict(spark, data_dir))


def verdict_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per email of the scoring batch."""
    return scoring.verdict_per_email(label_predictions(spark, data_dir))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the per-email verdicts as JSON and returns them read back."""
    return scoring.write_predictions(
        verdict_per_email(spark, data_dir), kept_path(spark, "predictions", data_dir)
    )


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the saved model, scores the batch and writes one verdict per email."""
    return scoring.score_job(
        saved_model(spark, data_dir),
        tables.scoring_records(spark, data_dir),
        kept_path(spark, "scores", data_dir),
    )


def scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the new batch, merges it into the current verdict table and shows each email before and after."""
    root = fresh_shared_path(spark, "verdicts")
    verdict_store.merge_batch(tables.prior_verdicts(spark, data_dir), root)
    path = saved_model_path(spark, data_dir)
    return scoring.scoring_run(
        forest.load(path), tables.scoring_records(spark, data_dir), root, kept_path(spark, "scores", data_dir), posixpath.basename(path)
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares model types and settings by cross-validation and saves the best."""
    return training.select_model(tables.account_records(spark, data_dir), model_root(spark, data_dir, "selected-models"))


def fraud_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caught and missed fraud at each probability threshold."""
    return training.fraud_threshold_report(tables.account_records(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a freshly trained model and of its saved-and-reloaded copy."""
    root = fresh_shared_path(spark, "roundtrip")
    records = tables.account_records(spark, data_dir)
    split = training.split_matrix(records)
    model = forest.fit(split.where("subset = 'train'"))
    path = forest.save(model, root)
    fresh = spark.newSession()
    reloaded = forest.load(path, fresh)
    batch = tables.scoring_records(spark, data_dir)
    before = scoring.predict_accounts(model, batch).select(
        "account_id", F.col("prediction").alias("prediction_before")
    )
    after_path = path + "-predictions"
    scoring.predict_accounts(reloaded, tables.scoring_records(fresh, data_dir)).select(
        "account_id", F.col("prediction").alias("prediction_after")
    ).write.mode("overwrite").parquet(after_path)
    return before.join(spark.read.parquet(after_path), "account_id")


# Profiling and statistics.


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(tables.account_records(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the four flat tables."""
    return profile.table_shapes(tables.account_records(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing count of every column of the four flat tables."""
    return profile.schema_report(tables.account_records(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing count of the label and every feature."""
    fm = _matrix(spark, data_dir)
    return profile.column_profile(fm, [c for c in fm.columns if c not in ("account_id", "customerEmail")])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the shared-address flag, order state, payment type and label."""
    records = tables.account_records(spark, data_dir)
    return profile.value_counts(
        [
            ("IsBillingAddressShared", features.feature_matrix(records), "IsBillingAddressShared"),
            ("orderState", flatten.flatten_orders(records), "orderState"),
            ("paymentMethodType", flatten.flatten_payment_methods(records), "paymentMethodType"),
            ("fraudulent", flatten.flatten_customers(records), "fraudulent"),
        ]
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles."""
    return profile.describe_features(_matrix(spark, data_dir))


def approx_describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch quartiles."""
    return profile.approx_describe_features(_matrix(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of label and features."""
    return profile.correlation_matrix(_matrix(spark, data_dir))


def label_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute correlation with the label."""
    return profile.label_correlation_ranking(_matrix(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature per label value."""
    return profile.class_means(_matrix(spark, data_dir))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of eight features per label, exact quartiles."""
    return profile.class_box_stats(_matrix(spark, data_dir))


def approx_class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of eight features per label, sketch quartiles."""
    return profile.approx_class_box_stats(_matrix(spark, data_dir))


def approx_top_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by at least 1% of all labelled records."""
    return profile.heavy_emails(tables.account_records(spark, data_dir))


def batch_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means and deviations of the training batch against the scoring batch."""
    return profile.batch_feature_comparison(
        _matrix(spark, data_dir),
        features.feature_matrix(tables.scoring_records(spark, data_dir), with_label=False),
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report of the labelled records; see ``exploration.report``."""
    return exploration.report(
        tables.account_records(spark, data_dir), saved_model(spark, data_dir), fresh_shared_path(spark, "exploration")
    )


def linked_account_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three balanced folds of the labelled accounts that keep linked ones together."""
    return training.linked_account_folds(tables.account_records(spark, data_dir))


def linked_account_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far accounts that share an identifier flatter the model's accuracy."""
    return training.linked_account_validation(tables.account_records(spark, data_dir))
