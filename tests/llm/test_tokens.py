"""Tokenizing, decoding and packing, against the tokenizer libraries and by round trip."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudscope.llm.byte_bpe import WORDS, ByteBPE, decoded_bytes, document_token_digests, encode_documents
from fraudscope.llm.packing import WordTokenizer, best_fit, pack, token_pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
# Deliberately odd strings, made up for the test.
ODD = ["", " ", "a" * 3000, "ab" * 500, " \n\n  x\t", "don't can'ts ''s", "<|endoftext|>", "ΑΣ ΣΑΣ İx", "éa ́b", "日本語🙂🙂ß", "x_y²½ 123\x00"]


def scrambled(alphabet: str, count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice(alphabet) for _ in range(50)) for _ in range(count)]


def ids_of(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, np.int32).tolist()


def test_merge_replay_gives_the_ids_of_tiktoken():
    own = ByteBPE.from_file(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=own.ranks, special_tokens={})
    texts = ODD + scrambled("abcdeinst er", 500) + scrambled("aab", 100)
    for text, encoded in zip(texts, own.encode(texts)):
        assert ids_of(encoded) == library.encode_ordinary(text)
        assert own.decode(np.frombuffer(encoded, np.int32)) == text.encode()


def test_word_tokenizer_gives_the_ids_of_its_library():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ODD + scrambled("abcdeinst'.,1ÉßΣ_²́\t", 500)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids_of(own) for own in WordTokenizer(path).encode(texts)] == [e.ids for e in expected]


def test_word_tokenizer_merges_each_word_once(monkeypatch):
    tokenizer = WordTokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))
    replay, merged = tokenizer.merger.replay, []
    monkeypatch.setattr(tokenizer.merger, "replay", lambda ids, lengths: merged.append(len(lengths)) or replay(ids, lengths))
    first = tokenizer.encode(["river stone!"])
    assert tokenizer.encode(["River STONE!", "(river)"])[0] == first[0]
    assert merged == [3, 2]


def test_documents_decode_to_their_texts(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    texts = [*ODD, None, ODD[3]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in encode_documents(rows, path).withColumn("decoded", decoded_bytes(F.col("token_ids"), path)).collect()}
    assert {i: bytes(r.decoded) for i, r in found.items()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert encode_documents(rows.limit(0), path).count() == 0


def test_digests_of_written_documents(spark, tmp_path):
    texts = [*ODD, None, "word " * 200_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_token_digests(spark, str(tmp_path), FOLDER)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ByteBPE.from_file(path).ranks, special_tokens={})
    result = {row.doc_id: tuple(row)[1:] for row in found.collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert result[i] == (len(ids), *(sha256(data.encode()).hexdigest() for data in (" ".join(map(str, ids)), text or "")))


def test_best_fit_fills_the_fullest_bin_with_room():
    bins = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins == [[0, 2], [1, 3, 4]]


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rng = random.Random(8)
    texts = [" ".join(["word"] * rng.choice([0, 1, 5, 30, 63, 64, 200])) for _ in range(300)] + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    pieces = token_pieces(rows, path, sequence_tokens=64)
    packed = pack(pieces, sequence_tokens=64).toPandas()
    library = Tokenizer.from_file(path)
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert own.piece.tolist() == list(range(-(-len(ids) // 64)))
        assert own.start.tolist() == list(range(0, len(ids), 64))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 64].tobytes()) for i in range(0, len(ids), 64)]
    assert packed.doc_id.nunique() == len(texts)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 64
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 64 + 1
    assert pack(pieces.limit(0), sequence_tokens=64).count() == 0
