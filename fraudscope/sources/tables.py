"""Readers for the stored tables the jobs start from.

Every table is Parquet, one folder or file per table name under a data folder.
Reads go through ``spark.read.parquet`` so that column pruning (including
nested fields) and filter pushdown reach the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled account records: account_id, customer, three arrays, fraudulent."""
    return read_table(spark, data_dir, "account_records")


def scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled account records to be scored."""
    return read_table(spark, data_dir, "scoring_records")


def record_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered JSON lines with delivery metadata."""
    return read_table(spark, data_dir, "record_feed")


def prior_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts written by earlier scoring runs."""
    return read_table(spark, data_dir, "prior_verdicts")
