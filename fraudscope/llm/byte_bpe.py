"""Byte-level BPE by replaying merges over a vocabulary of words.

Texts are cut into words, and each distinct word is encoded once.  All new words of a
batch form one corpus, over which the merges are replayed in rank order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import small_slices
from fraudscope.llm.merges import MergeReplay

#: Cuts a text into the words that are encoded separately.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of words whose ids a Python worker remembers between batches.
REMEMBERED_CHARACTERS = 5_000_000
#: Bytes of text encoded together; their new words share one replay.
BATCH_BYTES = 2**21


class ByteBPE:
    """Encoder and decoder for a vocabulary given as tokens in rank order; a token's id is its rank."""

    def __init__(self, tokens: list[bytes], word_pattern: str = WORDS) -> None:
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.cut = regex.compile(word_pattern).findall
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Reads lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls([base64.b64decode(token) for token, _ in sorted(pairs, key=lambda pair: int(pair[1]))])

    @cached_property
    def merger(self) -> MergeReplay:
        """Two tokens may be joined wherever their bytes together are a token."""
        merges = {}
        for rank, token in enumerate(self.tokens):
            for at in range(1, len(token)):
                left, right = self.ranks.get(token[:at]), self.ranks.get(token[at:])
                if left is not None and right is not None:
                    merges[left, right] = rank, rank
        return MergeReplay(merges)

    def replay(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        byte_ids = np.array([self.ranks[bytes([value])] for value in range(256)])
        return self.merger.replay(byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.array([len(word) for word in words], int))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers in the machine's byte order."""
        cut = [self.cut(text) for text in texts]
        if self.remembered > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.remembered = 0
        new = [word for word in set().union(*cut) if word not in self.known]
        self.remembered += sum(map(len, new))
        as_bytes = [word.encode() for word in new]
        # A word that is a token needs no merge.
        whole = [self.ranks.get(word) for word in as_bytes]
        self.known.update((word, np.int32(rank).tobytes()) for word, rank in zip(new, whole) if rank is not None)
        rest = [i for i, rank in enumerate(whole) if rank is None]
        replayed = self.replay([as_bytes[i] for i in rest])
        self.known.update((new[i], ids.tobytes()) for i, ids in zip(rest, replayed))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    @cached_property
    def decimal_array(self) -> np.ndarray:
        """Each id as text with a space after it."""
        return np.array([b"%d " % i for i in range(len(self.tokens))], object)

    @cached_property
    def token_array(self) -> np.ndarray:
        return np.array(self.tokens, object)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.token_array[ids].tolist())


_vocabularies: dict[str, ByteBPE] = {}


def vocabulary_at(path: str) -> ByteBPE:
    """The vocabulary of this Python worker; tasks after the first find its words encoded."""
    if path not in _vocabularies:
        _vocabularies[path] = ByteBPE.from_file(path)
    return _vocabularies[path]


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: doc_id and token_ids of its whole text.  A null text has none."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(ranks_path)
        for batch in small_slices(batches, BATCH_BYTES):
            ids = vocabulary.encode([text or "" for text in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(own) // 4 for own in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "token_ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, token_ids array<int>")


def decoded_bytes(token_ids: Column, ranks_path: str) -> Column:
    """The bytes that each list of ids stands for; a null list gives none."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        vocabulary = vocabulary_at(ranks_path)
        ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
        return pa.array([vocabulary.decode(ids[start:end]) for start, end in zip([0, *ends], ends)], pa.binary())

    return decode(token_ids)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids as decimal numbers with a space between them, and of the bytes
    that the ids decode to.  A null text counts as empty.  Ids are encoded, decoded and digested
    in one step, so that they never leave the task.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(ranks_path)
        for batch in small_slices(batches, BATCH_BYTES):
            rows = []
            for encoded in vocabulary.encode([text or "" for text in batch.column(1).to_pylist()]):
                ids = np.frombuffer(encoded, np.int32)
                decimals = b"".join(vocabulary.decimal_array[ids].tolist())[:-1]
                rows.append((len(ids), sha256(decimals).hexdigest(), sha256(vocabulary.decode(ids)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digested, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
