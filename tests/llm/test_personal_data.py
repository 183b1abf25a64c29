"""Pseudonyms keep formats, link equal values and leave other text alone.

All persons' data here is invented.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fraudscope.llm.pseudonyms import permute_number, permute_text, pseudonymise

VALUES = {
    "4952935900253052": r"\d{16}",
    "4111-1111-1111-1111": r"\d{4}-\d{4}-\d{4}-\d{4}",
    "+1 (171) 555-2028": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "Jörg.12@mail2.example.com": r"[A-Z]\w{3}\.\d\d@mail2\.example\.com",
    "5.203.196.18": r"(\d{1,3}\.){3}\d{1,3}",
    "2024-02-29": r"20\d\d-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.19\d\d",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
}
CLEAN = ["", "nothing here", "4952935900253053", "2023-02-30", "version 1.2.3.4.5 or 300.1.1.1", "GB83 WEST 1234 5698 7654 32", "in 1999, 12345 a@b"]


@pytest.fixture(scope="module")
def hidden(spark):
    texts = [f"x {value}, and {value} again" for value in VALUES] + CLEAN + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit("kept"))
    return texts, {row.doc_id: row for row in pseudonymise(rows, "key").collect()}


def test_values_are_replaced_within_their_format(hidden):
    texts, rows = hidden
    for i, (value, pattern) in enumerate(VALUES.items()):
        first, second = re.fullmatch(f"x ({pattern}), and ({pattern}) again", rows[i].text).group(1), rows[i].text
        assert value not in second and second.count(first) == 2
        assert rows[i].n_replaced == 2 and rows[i].found == "kept"


def test_other_texts_are_unchanged(hidden):
    texts, rows = hidden
    for i in range(len(VALUES), len(texts)):
        assert (rows[i].text, rows[i].n_replaced) == (texts[i], 0)


def test_values_end_where_they_are_valid(spark):
    # Each value of these made-up texts is followed or preceded by what could belong to it.
    card, phone, iban = "4111 1111 1111 1111", "+44 20 7946 0958", "AT61 1904 3002 3457 3201"
    texts = {
        f"{card} 12/25": [card],
        f"{card} 123": [card],
        f"no 12 {card} 12/25": [card],
        "4111-1111-1111-1111-2025-12": ["4111-1111-1111-1111"],
        f"{iban} BIC": [iban],
        f"{phone} {card}": [phone, card],
        f"+1 171 555 2028 {card} 123": ["+1 171 555 2028", card],
        f"+1 171 555 2028 2024-02-29 {iban} {card}": ["+1 171 555 2028", "2024-02-29", iban, card],
        f"{card}@mail.example.com joe@a.example,ann@a.example": [card, "joe", "ann"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pseudonymise(rows, "key").collect():
        text, values = list(texts.items())[row.doc_id]
        # Everything but the values stays, and no group of a value does.
        pattern = re.escape(text)
        for value in values:
            pattern = pattern.replace(re.escape(value), f"(.{{{len(value)}}})", 1)
        new = re.fullmatch(pattern, row.text)
        assert new and row.n_replaced == len(values), (text, row.text)
        assert all(a != b for a, b in zip(new.groups(), values)), row.text


def test_different_values_stay_different(spark):
    key = F.lit("key")
    numbers = spark.range(0, 75 * 487).select(permute_number(F.col("id"), 75, 487, key).alias("new"))
    assert numbers.agg(F.count_distinct("new"), F.min("new"), F.max("new")).first() == (75 * 487, 0, 75 * 487 - 1)
    texts = spark.range(0, 1000).select(permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), key).alias("new"))
    assert texts.agg(F.count_distinct("new")).first()[0] == 1000


def test_values_of_a_long_text_are_replaced_as_they_are_alone(spark):
    dates = [f"{1950 + i % 50}-0{1 + i % 9}-1{i % 10}" for i in range(450)]
    rows = spark.createDataFrame([(0, " and ".join(dates)), *((i + 1, date) for i, date in enumerate(dates))], "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymise(rows, "a key").collect()}
    assert found[0].n_replaced == 450
    assert found[0].text == " and ".join(found[i + 1].text for i in range(450))
