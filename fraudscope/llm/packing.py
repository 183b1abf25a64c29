"""Packs documents into token sequences of bounded length with little waste.

Documents are tokenised once, and longer ones are cut.  Partitions pack their pieces
by best fit and emit the nearly full sequences.  Underfull ones become items themselves
and meet those of other partitions, round by round, in fewer and fewer partitions.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import small_slices, written
from fraudscope.llm.merges import MergeReplay

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Sequences with at most this many free places are finished.
NEARLY_FULL = 4
#: Underfull sequences that one task repacks.
BINS_PER_TASK = 20_000
#: Partitions that meet in one of the next round.
FAN_IN = 4
#: Characters of runs without spaces whose ids a Python worker remembers between batches.
REMEMBERED_CHARACTERS = 12_000_000
#: Bytes of text tokenised together.
BATCH_BYTES = 2**23


class WordTokenizer:
    """Ids of whole texts from a BPE tokenizer file whose tokens never cross white space.

    Gives the ids of the library ``tokenizers`` without special tokens, for files that
    compose characters, put them in lower case, keep letters together, and mark the ends of
    words.  Each distinct run without spaces is tokenised once and remembered as its ids'
    bytes, so that a text's ids are looked up and joined.  So are the words that runs consist
    of, as many runs differ only by capitals and punctuation.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary, suffix = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"]
        self.cut = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in settings["model"]["merges"]]
        self.merger = MergeReplay({(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)})
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[symbol] for symbol in symbols])
        self.last = np.array([vocabulary[symbol + suffix] for symbol in symbols])
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def learn(self, runs: list[str]) -> None:
        """Remembers the ids of runs without spaces."""
        self.remembered += sum(map(len, runs))
        # Plain letters are one word; the pattern is only needed for the rest.
        whole = [run for run in runs if run.isascii() and run.isalpha()]
        mixed = [run for run in runs if not (run.isascii() and run.isalpha())]
        lowered = list(map(str.lower, whole))
        cut = [self.cut(run.lower() if run.isascii() else normal(run)) for run in mixed]
        new = list(set(lowered).union(*cut) - self.words.keys())
        encoded = [word.encode() for word in new]
        values, lengths = np.frombuffer(b"".join(encoded), np.uint8), np.array([len(word) for word in encoded], int)
        ids, ends = self.inner[values], np.cumsum(lengths) - 1
        ids[ends] = self.last[values[ends]]
        self.words.update((word, own.tobytes()) for word, own in zip(new, self.merger.replay(ids, lengths)))
        known = self.words.__getitem__
        self.runs.update(zip(whole, map(known, lowered)))
        self.runs.update((run, known(words[0]) if len(words) == 1 else b"".join(map(known, words))) for run, words in zip(mixed, cut))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers, in the machine's byte order."""
        if self.remembered > REMEMBERED_CHARACTERS:
            self.runs.clear()
            self.words.clear()
            self.remembered = 0
        met: set[str] = set()
        for text in texts:
            met.update(runs_of(text))
        self.learn(list(met - self.runs.keys()))
        # Cutting the texts again takes less than keeping all of their runs.
        return [b"".join(map(self.runs.__getitem__, runs_of(text))) for text in texts]


def runs_of(text: str) -> list[str]:
    """Cuts a text at spaces and line ends; other white space is left to the tokenizer's pattern."""
    return text.replace("\n", " ").split(" ")


def normal(run: str) -> str:
    """Composed characters in lower case, each for itself: a sigma at the end is like any other."""
    run = unicodedata.normalize("NFC", run)
    return "".join(map(str.lower, run)) if "Σ" in run else run.lower()


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable in Latin-1, else the next unused one from 256 on."""
    spare = map(chr, range(256, 512))
    return [chr(value) if 33 <= value <= 126 or 161 <= value <= 255 and value != 173 else next(spare) for value in range(256)]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; tasks after the first find its words learnt."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and then END_TOKEN; a null text has none of its own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(tokenizer_path)
        for batch in small_slices(batches, BATCH_BYTES):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = []
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids = np.frombuffer(ids, np.uint32).astype("<u4").tobytes() + END_TOKEN.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    own = ids[start : start + 4 * sequence_tokens]
                    rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            row, piece, start, length, crc = map(np.array, zip(*rows))
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Packs items, largest first, each into the fullest bin that still has room for it.

    Returns the items of each bin.  Bins are kept by free room, which takes at most
    ``capacity`` values, so an item finds its bin by one search.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(chosen)
    return bins


def repack(bins: pa.Table, capacity: int) -> pa.Table:
    """Packs whole bins into fuller ones.

    Each row is a piece with the sequence_id of its bin and its offset there.  A new bin
    takes the id of the largest one in it; ``used`` counts its tokens.
    """
    ids, own = np.unique(bins["sequence_id"].to_numpy(), return_inverse=True)
    length, offset = bins["length"].to_numpy(), bins["offset"].to_numpy()
    sizes = np.bincount(own, weights=length).astype(np.int64)
    target, shift, used = (np.empty(len(ids), np.int64) for _ in range(3))
    for members in best_fit(sizes, capacity):
        ends = np.cumsum(sizes[members])
        target[members] = ids[members[0]]
        shift[members] = ends - sizes[members]
        used[members] = ends[-1]
    for name, values in (("sequence_id", target[own]), ("offset", offset + shift[own]), ("used", used[own])):
        bins = bins.set_column(bins.column_names.index(name), name, pa.array(values))
    return bins


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to rows with a length of at most ``sequence_tokens``.

    A sequence's pieces lie in it without gaps.  Each round emits the nearly full
    sequences and hands on the others as items.  The rounds end when a single task has
    seen all that is left, or when one has saved no sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            yield from repack(pa.Table.from_batches(batches), sequence_tokens).to_batches()

    nearly_full = F.col("used") >= sequence_tokens - NEARLY_FULL
    waiting = pieces.select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("used")
    )
    tasks, before, finished = pieces.rdd.getNumPartitions(), None, []
    while True:
        result = written(waiting.mapInArrow(packed, waiting.schema), "packed")
        left = result.where(~nearly_full & (F.col("offset") == 0)).count()
        if left == 0 or tasks == 1 or left == before:
            finished.append(result)
            break
        finished.append(result.where(nearly_full))
        tasks, before = max(-(-left // BINS_PER_TASK), -(-tasks // FAN_IN)), left
        waiting = result.where(~nearly_full).repartition(tasks, "sequence_id")
    return reduce(DataFrame.unionByName, finished).drop("used")


def packed_documents(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places every piece of every document in a token sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(written(token_pieces(documents, path), "pieces"))
