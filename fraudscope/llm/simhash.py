"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked if theirs differ in few of them.
Fingerprints that do so agree in whole blocks of bits, so each fingerprint goes to one
bucket for every choice of blocks that may agree.  Inside a bucket, BK-trees find the
neighbours.  Trees are built where their bucket lies and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fraudscope.llm.common import as_bytes, small_slices, written
from fraudscope.operators.identifiers import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Blocks that a fingerprint's bits fall into; all but MAX_BITS of them must agree.
BLOCKS = 4
#: Fingerprints in one BK-tree; larger buckets are split into several trees.
TREE_SIZE = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """SimHash of a whole text: 8 bytes, highest bits first.

    Words are runs without ASCII white space, A-Z in lower case.  Each shingle, repeats
    included, votes with the bits of its XXH64; a bit is set if over half of them set it.
    A text with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id and fp, the fingerprint as a signed long.  A null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            prints = b"".join(fingerprint(text, shingle_words) for text in as_bytes(batch.column(1)))
            values = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fp long")


def bits_apart(a: int, b: int) -> int:
    """Hamming distance of two signed 64-bit values."""
    return ((a ^ b) & 0xFFFF_FFFF_FFFF_FFFF).bit_count()


class BKTree:
    """A metric tree over 64-bit values; a child's key is its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> None:
        self.nodes.append((value, {}))
        at = 0
        while at < len(self.nodes) - 1:
            parent, children = self.nodes[at]
            at = children.setdefault(bits_apart(value, parent), len(self.nodes) - 1)

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits away.

        By the triangle inequality, only children whose key differs from the parent's
        distance by at most the radius can lead to them.
        """
        found, open_nodes = [], [0] if self.nodes else []
        while open_nodes:
            node, children = self.nodes[open_nodes.pop()]
            distance = bits_apart(value, node)
            if distance <= radius:
                found.append(node)
            for key in range(distance - radius, distance + radius + 1):
                if key in children:
                    open_nodes.append(children[key])
        return found


def spanning_links(rows: list[tuple[bool, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same values as all links of (in_tree, value) rows with the tree would."""
    tree, root = BKTree(), {}

    def top(value: int) -> int:
        while (above := root.setdefault(value, value)) != value:
            root[value] = value = root[above]
        return value

    for in_tree, value in rows:
        for near in tree.within(value, radius):
            if (a := top(value)) != (b := top(near)):
                root[a] = b
                yield value, near
        if in_tree:
            tree.add(value)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``fp`` differing in at most ``max_bits`` bits."""
    blocks = max(BLOCKS, max_bits + 1)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for agreeing in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in agreeing)
        masks.append(mask - (1 << 64) * (mask >> 63))
    buckets = distinct.select(
        "fp",
        F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("at"),
    ).select("fp", "at.choice", "at.bits")
    crowded = buckets.groupBy("choice", "bits").count().where(F.col("count") > 1)
    # A large bucket becomes several trees.  Each pair of them is a group of its own, in which
    # the second tree's values look for neighbours in the first.
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fp"), trees).cast("int")
    grouped = (
        buckets.join(crowded, ["choice", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), trees - 1)))
        .select("choice", "bits", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), (F.col("own") <= F.col("other")).alias("in_tree"), "fp")
    )
    keys = ["choice", "bits", "first", "second"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(rows, lambda row: row[:4]):
            # Values of two different trees link only across them; inside one tree, as they come.
            links = list(spanning_links([(row[4], row[5]) for row in group], max_bits))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["u", "v"])

    return (
        grouped.repartition(*keys)
        .sortWithinPartitions(*keys, F.desc("in_tree"))
        .mapInArrow(linked, "u long, v long")
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fp and component_id, the smallest doc_id that links lead to.

    Null and empty texts share the fingerprint zero and so belong together.
    Repeated rows come back as often as they occur.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    # Few fingerprints have neighbours; only those need their group's smallest document.
    linked = groups.join(distinct, F.col("node") == F.col("fp"))
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked = linked.join(smallest, "component").select("fp", "component_id")
    by_print = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "smallest").alias("component_id"))
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def document_fingerprint_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each near-duplicate group, that of the smallest doc_id.

    Rows without a doc_id can't be told apart and stay.
    """
    groups = written(near_duplicate_groups(documents, shingle_words, max_bits), "near_duplicates")
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = documents.join(others, "doc_id", "left_anti").select(*documents.columns)
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where(F.col("count") > 1)
    if repeated.isEmpty():
        return kept
    unnamed = kept.where(F.col("doc_id").isNull())
    return kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).unionByName(unnamed)
