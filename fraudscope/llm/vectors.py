"""Embedding search: near-duplicate links by product quantisation, and exact top-k lists.

Near duplicates.  Vectors go to the inverted list of their nearest coarse centroid.  What
is left of each is stored as one code per subspace, and the length of the code's error.
A vector is looked for in all lists that a near duplicate could lie in.  Only its code
travels there: the vectors of the list look up their distances to it in tables.  The error
gives a lower bound of each true distance, so that only pairs that cannot be near are
dropped.  Vectors that still have a candidate then meet whole for the exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import written
from fraudscope.operators.identifiers import connected_components

MIN_COSINE = 0.93
#: Most vectors that the centroids and codes are fitted on; all vectors are indexed.
SAMPLE_SIZE = 20_000
#: Vectors that an inverted list should hold, and most lists, which bounds the broadcast model.
LIST_SIZE = 512
MAX_LISTS = 2048
SUBSPACES = 8
CODES = 256
#: How far beyond the border to a list a vector may lie and still be looked for there, as a
#: share of the largest near-duplicate distance.  1 would cover even neighbours that lie
#: exactly across the border; in many dimensions 0.4 reaches about 99 of 100.
REACH = 0.4
#: Vectors of a list, and codes from other lists, that one group holds; more are split.
BLOCK_ROWS = 2048
VISITOR_ROWS = 8192
QUERIES_AT_ONCE = 128


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0), F.lit(False)
    )


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _kmeans(rows: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(centres)) for column in rows.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_norms = (centres**2).sum(1) / 2
    parts = [(rows[i : i + 4096] @ centres.T - half_norms).argmax(1) for i in range(0, len(rows), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, int)


@dataclass
class ProductQuantiser:
    """Coarse centroids, and for each subspace the codes' positions around them."""

    centroids: np.ndarray
    parts: list[np.ndarray]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, n_lists: int, seed: int = 5) -> ProductQuantiser:
        rng = np.random.default_rng(seed)
        centroids = _kmeans(units, n_lists, rng)
        rest = units - centroids[_nearest(units, centroids)]
        parts = np.array_split(np.arange(units.shape[1]), min(SUBSPACES, units.shape[1]))
        return cls(centroids, parts, [_kmeans(rest[:, part], CODES, rng) for part in parts])

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its codes, and how far they are from it."""
        lists = _nearest(units, self.centroids)
        rest = units - self.centroids[lists]
        codes = np.stack([_nearest(rest[:, part], book) for part, book in zip(self.parts, self.codebooks)], axis=1)
        squares = sum(((rest[:, part] - book[codes[:, i]]) ** 2).sum(1) for i, (part, book) in enumerate(zip(self.parts, self.codebooks)))
        return lists, codes.astype(np.uint8), np.sqrt(squares)

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the centroids."""
        norms = (self.centroids**2).sum(1)
        return np.sqrt(np.maximum(norms[:, None] + norms - 2 * self.centroids @ self.centroids.T, 1e-12))

    def visits(self, units: np.ndarray, lists: np.ndarray, reach: float) -> list[np.ndarray]:
        """Later lists than a vector's own that its neighbours may lie in.

        A neighbour in another list lies beyond the plane halfway between the centroids.
        Looking only at later lists finds each pair once.
        """
        distances = (self.centroids**2).sum(1) - 2 * units @ self.centroids.T
        beyond = (distances - distances[np.arange(len(units)), lists][:, None]) / (2 * self.apart[lists])
        open_lists = (beyond <= reach) & (np.arange(len(self.centroids)) > lists[:, None])
        return [np.flatnonzero(row) for row in open_lists]

    def lookup_distances(self, units: np.ndarray, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance from each unit vector to each coded one, summed from tables.

        ``lists`` and ``codes`` say where the coded vectors lie.
        """
        used, place = np.unique(lists, return_inverse=True)
        total = (1 - 2 * units @ self.centroids[used].T).astype(np.float32).take(place, axis=1)
        for i, (part, book) in enumerate(zip(self.parts, self.codebooks)):
            total -= (2 * units[:, part] @ book.T).astype(np.float32).take(codes[:, i], axis=1)
            total += ((self.centroids[lists][:, part] + book[codes[:, i]]) ** 2).sum(1).astype(np.float32)
        return np.sqrt(np.maximum(total, 0))


def _units(column: pa.ChunkedArray) -> np.ndarray:
    vectors = matrix(column.combine_chunks()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(rows: pa.Table, asking: np.ndarray, asked: np.ndarray, may_link: Callable, min_cosine: float) -> pa.RecordBatch:
    """node, id, copies linked to and an id of the same component, for all rows that have links here.

    ``may_link(some)`` tells which of ``asked`` each of those places in ``asking`` may link with.
    """
    units, copies, ids = _units(rows["embedding"]), rows["copies"].to_numpy(), rows["id"].to_numpy()
    links = np.zeros(len(units), np.int64)
    root = np.arange(len(units))
    for start in range(0, len(asking) if len(asked) else 0, QUERIES_AT_ONCE):
        part = asking[start : start + QUERIES_AT_ONCE]
        near = may_link(part)
        some, other = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(some):
            continue
        linked = near[np.ix_(some, other)] & (units[part[some]] @ units[asked[other]].T >= min_cosine)
        links[part[some]] += linked @ copies[asked[other]]
        links[asked[other]] += copies[part[some]] @ linked
        for i, row in zip(part[some], linked):
            if row.any():
                met = np.append(root[asked[other[row]]], root[i])
                root[np.isin(root, met)] = met.min()
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64()) for column in (rows["node"].to_numpy()[found], ids[found], links[found], ids[root[found]])], ["node", "id", "links", "near"]
    )


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links vectors of the same label whose cosine is at least ``min_cosine``.

    embeddings: vec_id, embedding, label.  Returns vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id that links lead to) and kept (whether that is
    the row's own).  Rows without a label, and vectors that are null, zero, empty or not
    finite, have no links.  Equal vectors are compared once and counted as often as they occur.
    """
    sound = F.col("label").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", "label")
    distinct = rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = written(distinct.select("*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("node")), "vectors")
    found = [
        _links_of_width(distinct.where(F.col("width") == width), count, min_cosine)
        for width, count in distinct.groupBy("width").count().collect()
    ]
    if not found:
        singles = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        return singles.withColumn("kept", F.col("vec_id") == F.col("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = written(links, "vector_links")
    components = connected_components(links.where("id != near").select(F.col("id").alias("u"), F.col("near").alias("v")))
    # Two hashes of a vector, 128 bits together, stand for it where rows are matched.
    prints = [F.xxhash64("embedding").alias("print"), F.xxhash64(F.lit(1), "embedding").alias("second_print")]
    by_vector = (
        distinct.select("label", *prints, "node", "id", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .where((F.col("copies") > 1) | F.col("links").isNotNull())
    )
    matched = rows.select("vec_id", F.when(sound, F.col("label")).alias("label"), *prints).join(by_vector, ["label", "print", "second_print"], "left")
    return matched.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links_of_width(distinct: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """node, id, links and near for distinct vectors that all have the same number of components."""
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding"), "id").limit(SAMPLE_SIZE).toArrow()
    model = ProductQuantiser.fit(_units(sample["embedding"]), min(MAX_LISTS, -(-count // LIST_SIZE)))
    radius = np.sqrt(2 - 2 * min_cosine)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                units = _units(pa.chunked_array([part["embedding"]]))
                lists, codes, errors = model.encode(units)
                visits = [others.tolist() for others in model.visits(units, lists, REACH * radius)]
                added = [pa.array(lists, pa.int32()), pa.array([code.tobytes() for code in codes]), pa.array(errors), pa.array(visits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "home", "codes", "error", "visits"])

    base = distinct.select("label", "node", "id", "copies", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema) + ", home int, codes binary, error double, visits array<int>"
    index = written(base.mapInArrow(indexed, schema), "vector_index")
    members = index.withColumn("list", F.col("home")).drop("visits")
    visitors = index.select("label", "node", "home", "codes", "error", F.explode("visits").alias("list"))
    # Most lists fit into one group, and only the others need to be known.
    sizes = members.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    visited = visitors.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / VISITOR_ROWS).cast("int").alias("parts"))
    large = written(sizes.join(visited, ["label", "list"], "left").where("blocks > 1 OR parts > 1"), "large_lists")

    def placed(rows: DataFrame, pieces: str, groups: Column) -> DataFrame:
        sized = rows.join(large, ["label", "list"], "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1)), "parts": F.coalesce("parts", F.lit(1))})
        own = F.pmod(F.xxhash64("node"), F.col(pieces)).cast("int")
        return sized.withColumn("own", own).withColumn("at", F.explode(groups)).select("*", "at.i", "at.j").drop("at", "blocks", "parts")

    # Group (i, j) with i <= j lets blocks i and j of a list meet, and (i, i) also the first part
    # of the visitors.  Group (i, -p) lets block i meet their part p.
    def at(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.cast("int").alias("j"))

    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    more_parts = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p > 0)
    among = F.transform(every_block, lambda b: at(F.least(b, "own"), F.greatest(b, "own")))
    listed = placed(members, "blocks", F.concat(among, F.transform(more_parts, lambda p: at(F.col("own"), -p))))
    coded = placed(visitors, "parts", F.transform(every_block, lambda b: at(b, F.when(F.col("own") == 0, b).otherwise(-F.col("own")))))
    keys = ["label", "list", "i", "j"]
    grouped = listed.unionByName(coded, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, centroid, i, j), group in groups_of(batches, keys):
            whole = group["embedding"].is_valid()
            rows, visiting = group.filter(whole), group.filter(pc.invert(whole))
            if not len(rows):
                continue
            own = rows["own"].to_numpy()
            codes, errors = _codes(rows), rows["error"].to_numpy()
            units = _units(rows["embedding"])
            if j >= 0:
                asking, asked = np.flatnonzero(own == j), np.flatnonzero(own == i)
                homes = np.full(len(asked), centroid)

                def may_link(some: np.ndarray) -> np.ndarray:
                    near = model.lookup_distances(units[some], homes, codes[asked]) <= radius + errors[asked] + 1e-3
                    return near & (asked > some[:, None]) if i == j else near

                links = _links(rows, asking, asked, may_link, min_cosine)
                empty = [pa.nulls(len(links), kind) for kind in (pa.int32(), pa.int32(), pa.int32(), pa.bool_())]
                yield pa.RecordBatch.from_arrays([*links.columns, *empty], names)
            if len(visiting):
                wanted, wanting = np.zeros(len(visiting), bool), np.zeros(len(rows), bool)
                homes, codes, reach = visiting["home"].to_numpy(), _codes(visiting), radius + visiting["error"].to_numpy() + 1e-3
                for start in range(0, len(rows), QUERIES_AT_ONCE):
                    near = model.lookup_distances(units[start : start + QUERIES_AT_ONCE], homes, codes) <= reach
                    wanted |= near.any(0)
                    wanting[start : start + QUERIES_AT_ONCE] = near.any(1)
                nodes = np.concatenate([rows["node"].to_numpy()[wanting], visiting["node"].to_numpy()[wanted]])
                group_of = [pa.array(np.full(len(nodes), value), pa.int32()) for value in (centroid, i, j)]
                is_listed = pa.array(np.arange(len(nodes)) < wanting.sum())
                yield pa.RecordBatch.from_arrays([pa.array(nodes), *(pa.nulls(len(nodes), pa.int64()) for _ in range(3)), *group_of, is_listed], names)

    names = ["node", "id", "links", "near", "list", "i", "j", "listed"]
    found = written(grouped.mapInArrow(met, "node long, id long, links long, near long, list int, i int, j int, listed boolean"), "vector_meetings")
    candidates = found.where("links IS NULL").select("node", "list", "i", "j", "listed").join(base, "node")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups_of(batches, keys):
            listed = rows["listed"].to_numpy()
            asked = np.flatnonzero(listed)
            yield _links(rows, np.flatnonzero(~listed), asked, lambda some: np.ones((len(some), len(asked)), bool), min_cosine)

    exact = candidates.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "node long, id long, links long, near long")
    return found.where("links IS NOT NULL").select("node", "id", "links", "near").unionByName(exact)


def _codes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(len(rows), -1)


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Each key and all of its rows, from batches sorted by the keys."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in keys]
        starts = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1
        for start, end in zip([0, *starts], [*starts, batch.num_rows]):
            key = tuple(column[start].item() if hasattr(column[start], "item") else column[start] for column in columns)
            if waiting and key != last:
                yield last, pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield last, pa.Table.from_batches(waiting)


def embedding_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
