"""Language identification by a byte-level convolutional network.

Texts are cut into windows of fixed length.  Filters of several widths slide over a
window's bytes; each filter's strongest answer feeds a softmax over the languages.
A document's language is the one with the highest mean log-probability over all of
its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import as_bytes, held_out, small_slices

#: Bytes in a window, and the widths and number of the filters that read it.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: About as many documents as training looks at, at most, and most windows from each of them.
SAMPLE_SIZE = 6_000
WINDOWS_PER_DOCUMENT = 4
SEED = 5
#: The commonest language has at most about this many times the training windows of any other.
RAREST = 5
STEPS = 1500
BATCH_SIZE = 64
#: The answer for a text without any letter.
UNDETERMINED = "und"
#: Windows that go through the network at a time; their activations fit the CPU's cache.
CHUNK = 64


def windows_of(text: bytes) -> np.ndarray:
    """All bytes of the text in rows of WINDOW bytes, A-Z in lower case.

    Rows overlap by the widest filter less one, so that no filter position is lost.
    The last row is filled up with spaces.
    """
    step = WINDOW - max(WIDTHS) + 1
    rows = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    data = np.frombuffer(text.lower().ljust((rows - 1) * step + WINDOW), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, WINDOW)[::step]


@dataclass
class LanguageModel:
    """filters[i][k] holds, for offset k of width WIDTHS[i], each byte's weight in each filter."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's answer at every position of every window."""
        for table in self.filters:
            positions = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :positions], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k : k + positions], axis=0)
            yield total

    @cached_property
    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, the summed weights of each two neighbouring bytes, then of a byte left over.

        Tasks build them when they first predict; they halve the lookups.
        """
        return [
            [(table[k][:, None] + table[k + 1]).reshape(-1, FILTERS) for k in range(0, len(table) - 1, 2)]
            + [table[-1]] * (len(table) % 2)
            for table in self.filters
        ]

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's strongest answer in each window."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        found = []
        for width, tables in zip(WIDTHS, self.pair_tables):
            positions = windows.shape[1] - width + 1
            total = 0
            for k, table in enumerate(tables):
                keys = pairs if len(table) > 256 else windows
                total = total + table.take(keys[:, 2 * k : 2 * k + positions], axis=0)
            found.append(total.max(axis=1))
        return np.concatenate(found, axis=1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.strongest(windows[start : start + CHUNK]) for start in range(0, len(windows), CHUNK)]
        pooled = np.maximum(np.concatenate(parts) + self.bias, 0)
        return log_softmax(pooled @ self.dense + self.offset)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_language_model(windows: np.ndarray, classes: np.ndarray, languages: list[str], seed: int = 11) -> LanguageModel:
    """Trains on windows (rows of bytes) and the index of each one's language."""
    rng = np.random.default_rng(seed)
    n_pooled = FILTERS * len(WIDTHS)
    model = LanguageModel(
        languages,
        [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(n_pooled, np.float32),
        rng.normal(0, n_pooled**-0.5, (n_pooled, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*model.filters, model.bias, model.dense, model.offset]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_class = [np.flatnonzero(classes == c) for c in range(len(languages))]
    for step in range(1, STEPS + 1):
        # Every language has the same share of a batch, however rare it is.
        wanted = rng.integers(0, len(languages), BATCH_SIZE)
        chosen = np.array([rng.choice(by_class[c]) for c in wanted])
        batch = windows[chosen]
        peaks, pooled = [], []
        for answer in model.answers(batch):
            peaks.append(answer.argmax(axis=1))
            pooled.append(answer.max(axis=1))
        raw = np.concatenate(pooled, axis=1) + model.bias
        active = np.maximum(raw, 0)
        slope = np.exp(log_softmax(active @ model.dense + model.offset))
        slope[np.arange(BATCH_SIZE), wanted] -= 1
        slope /= BATCH_SIZE
        back = (slope @ model.dense.T) * (raw > 0)
        gradients = []
        # Only the position where a filter answered most strongly has a gradient.
        for i, table in enumerate(model.filters):
            gradient = np.zeros_like(table)
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(table)):
                seen = np.take_along_axis(batch, peaks[i] + k, axis=1)
                np.add.at(gradient[k], (seen, np.arange(FILTERS)[None, :]), part)
            gradients.append(gradient)
        gradients += [back.sum(0), active.T @ slope + 1e-4 * model.dense, slope.sum(0)]
        rate = 0.01 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        languages, found = [], []
        for language, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            windows = windows_of(text)
            spread = np.linspace(0, len(windows) - 1, min(len(windows), WINDOWS_PER_DOCUMENT)).astype(int)
            for i in spread:
                languages.append(language)
                found.append(windows[i].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(found, pa.binary())], ["lang", "window"])


def train_language_model(documents: DataFrame, sample_size: int = SAMPLE_SIZE) -> LanguageModel | None:
    """Learns from text and lang of documents outside the held-out fold.

    About ``sample_size`` documents are used, as many of each language, or all of a rarer one,
    and a few windows spread over each.  Rows without text or lang are left out; None if there
    are no others.
    """
    known = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for language, count in counts.items() for x in (language, sample_size / len(counts) / count)))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(10**9)) / 10**9
    texts = known.where(drawn < share[F.col("lang")]).select("lang", "text")
    rows = texts.mapInArrow(_training_windows, "lang string, window binary").collect()
    languages = sorted({row.lang for row in rows})
    classes = np.array([languages.index(row.lang) for row in rows])
    windows = np.frombuffer(b"".join(row.window for row in rows), np.uint8).reshape(-1, WINDOW)
    # Windows of rare languages are repeated, or else they would hardly count.
    sizes = np.bincount(classes)
    copies = np.maximum(1, sizes.max() // np.maximum(RAREST * sizes, 1))[classes]
    return fit_language_model(np.repeat(windows, copies, axis=0), np.repeat(classes, copies), languages)


def identified_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang and score, the mean probability of that language over the whole text.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text
    when there is no model.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages, scores = [], []
        for own, readable in zip(as_bytes(texts), has_letter.to_pylist()):
            if not readable or model is None:
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            means = model.log_probabilities(windows_of(own)).mean(axis=0, keepdims=True)
            share = np.exp(log_softmax(means))[0]
            languages.append(model.languages[int(share.argmax())])
            scores.append(float(min(share.max(), 1)))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, from a model trained outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identified_language(F.col("text"), train_language_model(documents))
    named = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
