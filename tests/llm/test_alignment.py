"""Token alignment against the tokenizer libraries and a plain count of overlapping tokens."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fraudscope.llm import alignment
from fraudscope.llm.alignment import align_documents
from fraudscope.llm.packing import byte_symbols

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
# Deliberately odd strings, made up for the test.
ODD = [None, "", " ", "  a  b \n\tc  ", "a▁b", "<s>x</s><|endoftext|><unk>", "日本語🙂ß é́", "\x00\x1c x", "don't", "z" * 5000, "naïve café " * 900]


def expected(texts: list[str | None], a_path: str, b_path: str) -> list[tuple]:
    """Compares every token of one tokenizer with every token of the other that is near it."""
    a_library, b_library = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_library.encode_special_tokens = True
    byte_of = {symbol: value for value, symbol in enumerate(byte_symbols())}

    def a_bytes(i: int) -> bytes:
        return bytes(byte_of[c] for c in a_library.id_to_token(i))

    def b_bytes(i: int) -> bytes:
        piece = b_library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids: list[int], token_bytes) -> list[tuple[int, int, int]]:
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(token_bytes(i))))
            at = found[-1][2]
        return found

    aligned = []
    for text in texts:
        a_ids, b_ids = a_library.encode(f" {text}", add_special_tokens=False).ids, b_library.encode(text or "")
        if not text or not b"".join(map(a_bytes, a_ids)) == b"".join(map(b_bytes, b_ids)) == f" {text}".encode():
            aligned.append(None)
            continue
        a, b = spans(a_ids, a_bytes), spans(b_ids, b_bytes)
        links = [(i, j) for at, (i, start, end) in enumerate(a) for j, first, last in b if start < last and first < end]
        groups, own_a, own_b, rest = [], [], [], list(b)
        for i, _, end in a:
            own_a.append(i)
            while rest and rest[0][2] <= end:
                own_b.append(rest.pop(0))
            if own_b and own_b[-1][2] == end:
                groups.append(f"{','.join(map(str, own_a))}|{','.join(str(j) for j, *_ in own_b)}")
                own_a, own_b = [], []
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for found in aligned if found for link in set(found[3]))
    highest = defaultdict(int)
    for (i, _), count in counts.items():
        highest[i] = max(highest[i], count)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[0]] for link in links), sum(map(counts.get, links)), sha256(";".join(groups).encode()).hexdigest())
        if found
        else (0, 0, 0, 0, 0, 0, "")
        for found in aligned
        for n_a, n_b, groups, links in [found or (0, 0, [], [])]
    ]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 20, 1])
def test_alignment_equals_plain_count(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abcdeinst'.,1ÉßΣ_²́\t  ") for _ in range(60)) for _ in range(60)] + ["one two"] * 3
    a_path, b_path = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, link string")
    found = align_documents(rows.repartition(3), a_path, b_path)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    result = {row.doc_id: tuple(row)[1:] for row in found.collect()}
    assert [result[i] for i in range(len(texts))] == expected(texts, a_path, b_path)


def test_empty_table_and_repeated_rows(spark):
    a_path, b_path = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, "a word"), (1, "a word"), (None, "a word")], "doc_id long, text string")
    assert align_documents(rows.limit(0), a_path, b_path).count() == 0
    assert [(r.n_links, r.n_best, r.count_sum) for r in align_documents(rows, a_path, b_path).collect()] == [(2, 2, 6)] * 3
