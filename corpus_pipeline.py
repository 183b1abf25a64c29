"""Turns raw documents into packed token sequences for training.

Each stage reads what the one before it kept.  All but the last return the columns of
``documents``; the last places every remaining document's tokens in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import written
from fraudscope.llm.language import UNDETERMINED, identified_language, train_language_model
from fraudscope.llm.packing import pack, token_pieces
from fraudscope.llm.pseudonyms import pseudonymise, session_key
from fraudscope.llm.quality import GOOD_SCORE, quality_score, train_quality_model
from fraudscope.llm.simhash import without_near_duplicates

#: Documents whose likeliest language is less probable than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier accepts.

    Without any good document to learn from, there is no ground to reject one: all stay.
    """
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_SCORE) if model.trained else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a recognisable language.

    If no document to learn from names its language, none can be recognised: all stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    found = identified_language(F.col("text"), model)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms; n_chars follows the text.

    The key comes from the setting ``spark.fraudscope.pseudonymKey``, or is drawn for the session.
    """
    hidden = pseudonymise(docs, session_key(spark))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        hidden = hidden.withColumn("n_chars", F.when(F.col("n_replaced") > 0, size).otherwise(F.col("n_chars")))
    return hidden.select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents' tokens in sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs, path), "pieces"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_distinct),
    ("personal_data", hide_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
