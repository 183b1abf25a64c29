"""Aligns the tokens that two tokenizers make of the same texts.

The bytes at which tokens of both end cut a text into groups.  Tokens of the two are linked
if they share a byte.  How many documents link a pair of tokens tells how well the two stand
for each other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.byte_bpe import WORDS
from fraudscope.llm.common import small_slices, written
from fraudscope.llm.packing import byte_symbols

#: Most pairs of tokens whose counts are broadcast, the commonest first.
BROADCAST_PAIRS = 1_000_000
#: Bytes of text tokenised together.
BATCH_BYTES = 2**20


class Vocabulary:
    """Each token's bytes, their number, and its id as text followed by each of ``,|;``."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array(list(map(len, tokens)))
        self.texts = np.array([[f"{i}{mark}" for i in range(len(tokens))] for mark in ",|;"], object)


class Alignment:
    """The tokens ``a`` and ``b`` of one text, cut into groups where tokens of both end.

    ``a_cuts`` and ``b_cuts`` tell how many tokens lie before each group's end; ``links`` are
    the pairs of places in ``a`` and ``b`` of tokens that share a byte.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> None:
        self.a, self.b = a, b
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        a_at = dict(zip(a_ends.tolist(), range(1, len(a) + 1)))
        b_at = dict(zip(b_ends.tolist(), range(1, len(b) + 1)))
        shared = sorted(a_at.keys() & b_at.keys())
        self.a_cuts = np.array(list(map(a_at.__getitem__, shared)))
        self.b_cuts = np.array(list(map(b_at.__getitem__, shared)))
        # In a group, every byte at which a token of either ends also ends one link.
        ends = np.sort(np.concatenate([a_ends, np.delete(b_ends, self.b_cuts - 1)]), kind="stable")
        self.links = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)

    def text(self, a_texts: np.ndarray, b_texts: np.ndarray) -> str:
        """The groups' ids, written as ``a1,a2|b1;a3|b2,b3``."""
        group = np.arange(len(self.a_cuts))
        a_sizes, b_sizes = np.diff(self.a_cuts, prepend=0), np.diff(self.b_cuts, prepend=0)
        a_marks, b_marks = np.zeros(len(self.a), int), np.zeros(len(self.b), int)
        a_marks[self.a_cuts - 1], b_marks[self.b_cuts - 1] = 1, 2
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + (self.b_cuts - b_sizes)[np.repeat(group, a_sizes)]] = a_texts[a_marks, self.a]
        parts[np.arange(len(self.b)) + self.a_cuts[np.repeat(group, b_sizes)]] = b_texts[b_marks, self.b]
        return "".join(parts.tolist())[:-1]


class Aligner:
    """Tokenises texts by two vocabularies and aligns the results.

    ``a_path`` is a byte-level BPE file of the library tokenizers, ``b_path`` a sentencepiece
    model with byte fallback that puts a space before each text.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        with open(a_path, encoding="utf-8") as file:
            settings = json.load(file)
        byte_of = {symbol: value for value, symbol in enumerate(byte_symbols())}
        special = {token["id"] for token in settings["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in settings["model"]["vocab"].items() if i not in special}
        # The library tiktoken takes a fifth of the time for the same ids.
        self.encode_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        tokens = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        model = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.encode_b = lambda texts: model.encode(texts, num_threads=1)
        pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
        self.b = Vocabulary([bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces])

    def align(self, texts: list[str | None]) -> Iterator[Alignment | None]:
        """Aligns the tokens of each text with a space before it.

        None for texts without tokens: null and empty ones, and those whose bytes the second
        tokenizer changes.
        """
        for text, b_ids in zip(texts, self.encode_b([text or "" for text in texts])):
            # Byte-level tokens always spell the text.
            if text and b"".join(map(self.b.tokens.__getitem__, b_ids)) == f" {text}".encode():
                a, b = self.encode_a(f" {text}").astype(np.int64), np.array(b_ids)
                yield Alignment(a, b, self.a.lengths[a], self.b.lengths[b])
            else:
                yield None


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner_at(a_path: str, b_path: str) -> Aligner:
    """The aligner of this Python worker, which later tasks find loaded."""
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def token_links(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links and times.

    links holds each linked pair of tokens once, as A's id * 2 ** 32 + B's id; times tells how
    often it occurs.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_at(a_path, b_path)
        for batch in small_slices(batches, BATCH_BYTES):
            rows = []
            for found in aligner.align(batch.column(1).to_pylist()):
                if found is None:
                    rows.append((0, 0, 0, 0, "", [], []))
                    continue
                digest = sha256(found.text(aligner.a.texts, aligner.b.texts).encode()).hexdigest()
                a_at, b_at = found.links
                links, times = np.unique(found.a[a_at] << 32 | found.b[b_at], return_counts=True)
                rows.append((len(found.a), len(found.b), len(found.a_cuts), len(a_at), digest, links, times))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
    kinds = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2]
    schema = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<long>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, {schema}")


def align_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document doc_id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum and groups_sha256.

    A link's count is the number of documents that link the same two tokens.  n_best is how many
    of the links have the highest count of their A token, ties included; count_sum adds up
    the counts.  groups_sha256 is the digest of all groups' ids, as in ``a1,a2|b1;a3|b2,b3``.
    Documents without tokens (see ``Aligner.align``) have zeros and an empty groups_sha256.
    Repeated documents are counted and returned each for itself; other columns are ignored.

    The counts of the commonest pairs are broadcast, so that only rare links are shuffled.
    """
    found = written(token_links(documents, a_path, b_path), "token_links").withColumn("row", F.monotonically_increasing_id())
    counts = found.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = written(counts.withColumn("best", F.col("count") == highest), "link_counts")
    common = counts.orderBy(F.desc("count"), "link").limit(BROADCAST_PAIRS)

    links = found.select("row", F.explode(F.arrays_zip("links", "times")).alias("own")).select("row", "own.times", F.col("own.links").alias("link"))
    counted = links.join(F.broadcast(common), "link", "left")
    rare = counted.where(F.col("count").isNull()).select("row", "times", "link").join(counts, "link")
    sums = (
        counted.where(F.col("count").isNotNull())
        .unionByName(rare)
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    totals = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")]
    return found.join(sums, "row", "left").select("doc_id", *sizes, *totals, "groups_sha256")


def document_alignments(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document's tokens by a byte-level and a piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_documents(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
