"""Finds credentials in texts and removes false positives with a random forest.

Any long run of key characters is a candidate, and so is whatever is assigned to a
credential name.  The forest judges it by length, changes
between kinds of characters, how much of it dictionary words cover, signs of a path, and
the words beside it.  It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import small_slices, written

#: A run of characters that keys consist of, with at least one digit or only capitals.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*\d|[A-Z]{16})[A-Za-z0-9_+/=-]{12,}")
#: Names that a credential is assigned to.
CREDENTIAL_NAMES = ("api_key", "apikey", "auth", "credential", "key", "passwd", "password", "pwd", "secret", "token")
#: Signs that assign a value to the name before them.
SIGN = "(?::=|=>|=|:)"
ASSIGNED = re.compile(rf"(?:{'|'.join(CREDENTIAL_NAMES)})[\"']?\s*{SIGN}\s*[\"']?$", re.IGNORECASE)
#: A sign's place, a credential name before it, and the whole quoted or unspaced value after it.
SIGNS = re.compile(SIGN)
#: "key" ends common words such as "monkey", so it must begin a word or, as "Key", a part of one.
NAME_BEFORE = re.compile(rf"(?:(?i:{'|'.join(name for name in CREDENTIAL_NAMES if name != 'key')})|(?<![A-Za-z])(?i:key)|(?<=[a-z])Key)[\"']?\s*$")
VALUE_AFTER = re.compile(r"""\s*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|([^\s"'=:>]\S*))""")
#: Forms that issuers give their keys.
ISSUED = (
    r"AKIA[A-Z2-7]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"sk_live_[A-Za-z0-9]{16,}",
)
ISSUED_KEY = re.compile("|".join(ISSUED))
#: Characters of text beside a candidate that are looked at.
CONTEXT = 40
FEATURES = ("length", "transitions", "digits", "capitals", "covered", "path", "named", "assigned", "quoted")
#: Most words in the dictionary, which is sent to all tasks.
DICTIONARY_WORDS = 20_000
#: About as many labelled secrets, and as many other findings, as the forest is fitted on, at most.
MAX_SECRETS = 25_000
MAX_OTHERS = 25_000
#: Share of the training weight that secrets have at least, however rare they are.
LEAST_SHARE = 0.25
TREES = 30
SEED = 9


def common_words(documents: DataFrame) -> list[str]:
    """The words of three letters or more that recur most often in all documents, most frequent first."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counted = words.groupBy("word").count().where(F.col("count") > 2)
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def covered_share(value: str, words: set[str], longest: int = 12) -> float:
    """Share of the characters that dictionary words cover, taking the longest word at each place."""
    text, at, covered = value.lower(), 0, 0
    while at < len(text):
        size = next((n for n in range(min(longest, len(text) - at), 2, -1) if text[at : at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(text)


def finding_features(value: str, before: str, after: str, words: set[str]) -> list[float]:
    """The measures named in FEATURES."""
    # A name joined to its value, as in password=..., counts as text before it.
    name, sign, rest = value.partition("=")
    if sign and rest.strip("=") and not ASSIGNED.search(before):
        before, value = before + name + sign, rest
    kinds = re.sub(r"[^A-Za-z\d]", "-", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", value))))
    nearby = (before + " " + after).lower()
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        kinds.count("0") / len(value),
        kinds.count("A") / len(value),
        covered_share(value, words),
        float(value.count("/") + before.endswith(("/", ".", "\\")) + after.startswith((".", "/"))),
        float(any(known in nearby for known in CREDENTIAL_NAMES)),
        float(bool(ASSIGNED.search(before))),
        float(before[-1:] in ("'", '"') and before[-1:] == after[:1]),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order and without overlaps.

    A value assigned to a credential name replaces runs of key characters that are only
    parts of it, except for keys in an issuer's form.
    """
    runs = [match.span() for match in CANDIDATE.finditer(text)]
    assigned = []
    for sign in SIGNS.finditer(text):
        if (assigned and sign.start() < assigned[-1][1]) or not NAME_BEFORE.search(text, max(0, sign.start() - CONTEXT), sign.start()):
            continue
        if value := VALUE_AFTER.match(text, sign.end()):
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:  # without quotes, a sentence's punctuation may follow
                end = start + len(value[3].rstrip(".,;"))
            if start < end:
                assigned.append((start, end))
    if not assigned:
        return runs
    spans, at = [], 0
    for start, end in assigned:
        while at < len(runs) and runs[at][1] <= start:
            spans.append(runs[at])
            at += 1
        last = at
        while last < len(runs) and runs[last][0] < end:
            last += 1
        within = runs[at:last]
        whole = [run for run in within if (run[0] <= start and end <= run[1]) or ISSUED_KEY.fullmatch(text, *run)]
        spans += whole or [(start, end)]
        # A run that goes on behind this value may reach into the next one.
        at = last
    return spans + runs[at:]


def candidate_findings(documents: DataFrame, words: list[str]) -> DataFrame:
    """One row per candidate: doc_id, start (in characters, from 0), value, before, after and its features."""
    known = set(words)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for start, end in candidate_spans(text or ""):
                    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
                    rows.append((row, start, value, before, after, finding_features(value, before, after, known)))
            if rows:
                row, *columns = zip(*rows)
                kinds = (pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64()))
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *arrays], ["doc_id", "start", "value", "before", "after", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start int, value string, before string, after string, features array<double>"
    return documents.select("doc_id", "text").mapInArrow(found, schema)


def evident(value: Column, before: Column) -> Column:
    """Labels a finding by strong evidence; null where there is none.

    Secrets (1) have an issuer's form, or several digits and an assignment to a credential
    name.  Others (0) are not assigned to such a name, or are plainly no credential: a small
    number, a word without quotes, a variable or a call.
    """
    name = "|".join(CREDENTIAL_NAMES)
    issued = value.rlike(f"^(?:{'|'.join(ISSUED)})$")
    joined = value.rlike(rf"(?i)^(?:{name})=.*\d.*\d")
    assigned = before.rlike(rf"(?i)(?:{name})[\"']?\s*{SIGN}\s*[\"']?$")
    plain = value.rlike(r"^\d{1,3}$|^[$%<{]+[A-Za-z_]|^[A-Za-z_][\w.]*[(\[]") | (~before.rlike("[\"']$") & value.rlike(r"^\p{L}\p{Ll}*$"))
    return (
        F.when(issued | joined, 1.0)
        .when(~assigned | plain, 0.0)
        .when(value.rlike(r"\d.*\d") & (F.length(value) >= 6), 1.0)
    )


def confirmed_secrets(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Findings that the forest takes for secrets, with their score (over 0.5).

    findings: rows of ``candidate_findings``.  labelled: features and is_secret (1 or 0, or
    null if unknown; such rows are not learned from).
    With labels of one kind only, that kind is every finding's.

    Secrets and others are sampled apart, so that all secrets are learned from where they
    are rare.
    """
    labelled = labelled.where(F.col("is_secret").isNotNull())
    total, secrets = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_secret"), F.lit(0.0))).first()
    if not 0 < secrets < total:
        return findings.withColumn("score", F.lit(float(bool(secrets)))).where(F.col("score") > 0.5)
    others = total - secrets
    shares = {1.0: min(1.0, MAX_SECRETS / secrets), 0.0: min(1.0, MAX_OTHERS / others)}
    sample = labelled.sampleBy("is_secret", shares, SEED).select(array_to_vector("features").alias("vector"), "is_secret")
    # Rare secrets are repeated, as the forest looks for thresholds in a part of the rows only.
    ratio = others * shares[0.0] / (secrets * shares[1.0])
    copies = max(1, round(ratio * LEAST_SHARE / (1 - LEAST_SHARE)))
    repeated = F.explode(F.array_repeat("is_secret", F.when(F.col("is_secret") == 1, copies).otherwise(1)))
    share = max(secrets / total, LEAST_SHARE)
    weight = F.when(F.col("is_secret") == 1, share / (1 - share) * ratio / copies).otherwise(1.0)
    weighted = sample.select("vector", repeated.alias("is_secret")).withColumn("weight", weight)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="is_secret", weightCol="weight", numTrees=TREES, maxDepth=6, seed=SEED
    ).fit(weighted)
    judged = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") > 0.5).select(*findings.columns, "score")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Place and score of every credential in the documents; the value itself is shown only in part."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    findings = written(candidate_findings(documents, common_words(documents)), "findings")
    labelled = findings.withColumn("is_secret", evident(F.col("value"), F.col("before")))
    secrets = confirmed_secrets(findings, labelled)
    return secrets.select("doc_id", "start", F.length("value").alias("length"), F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"), "score")
