"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of its products with random directions, and
orders all vectors by these signs read one after the other. Near vectors agree in
their first signs and come to lie close together, so every vector is compared with
a bounded number of its followers only. The verified links of all passes together
give the groups. Inside a group every vector is then compared with every other in
blocks of bounded size, which counts its links exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.llm.components import connected_components
from sheetlens.session import materialize

MIN_COSINE = 0.95
PASSES = 20
WINDOW = 64
SIGNS = 62
BLOCK_VECTORS = 1024
_CHUNK = 512


def _unit(rows: list) -> np.ndarray:
    vectors = np.array(rows, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _projected(passes: int, seed: int = 11):
    """One row per vector and pass with its signs packed into a long."""

    def hashed(batches: Iterator) -> Iterator:
        places = np.int64(1) << np.arange(SIGNS - 1, -1, -1)
        for batch in batches:
            nodes, rows = batch.column("node").to_numpy(), batch.column("vector").to_pylist()
            sizes = np.array([len(r) for r in rows])
            for size in np.unique(sizes):  # only vectors of one length are comparable
                of = np.flatnonzero(sizes == size)
                vectors = np.array([rows[i] for i in of], np.float64)
                rng = np.random.default_rng((seed, int(size)))
                for number in range(passes):
                    signs = vectors @ rng.standard_normal((size, SIGNS)) > 0
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(of), size, np.int32)),
                            pa.array(np.full(len(of), number, np.int32)),
                            pa.array(signs @ places),
                            pa.array(nodes[of]),
                            pa.array([rows[i] for i in of], pa.list_(pa.float32())),
                        ],
                        ["size", "pass", "signs", "node", "vector"],
                    )

    return hashed


def _window_links(vectors: np.ndarray, nodes: np.ndarray, fresh: int, window: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what near followers share, without listing every pair.

    Every vector takes the smallest label among itself and its links, until
    nothing changes; it is then linked to the vector that gave the label last.
    """
    near = vectors @ vectors.T >= min_cosine
    apart = np.abs(np.subtract.outer(np.arange(len(nodes)), np.arange(len(nodes))))
    near &= apart <= window
    near[:fresh, :fresh] = False  # compared in the chunk before
    np.fill_diagonal(near, True)
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near = near[np.ix_(linked, linked)]
    label = np.arange(len(linked))
    while True:
        lower = np.where(near, label, len(linked)).min(axis=1, initial=len(linked))
        if (lower == label).all():
            break
        label = lower
    other = label != np.arange(len(linked))
    return nodes[linked[other]], nodes[linked[label[other]]]


def _compared(window: int, min_cosine: float):
    """Compare each vector of a sorted partition with its next ``window`` ones."""

    def linked(batches: Iterator) -> Iterator:
        place, nodes, rows = None, np.empty(0, np.int64), np.empty((0, 0))
        for batch in batches:
            places = list(zip(batch.column("size").to_pylist(), batch.column("pass").to_pylist(), strict=True))
            new_nodes, vectors = batch.column("node").to_numpy(), batch.column("vector").to_pylist()
            start = 0
            while start < len(places):
                end = start + 1
                while end < len(places) and end - start < _CHUNK and places[end] == places[start]:
                    end += 1
                if places[start] != place:
                    place, nodes, rows = places[start], np.empty(0, np.int64), np.empty((0, places[start][0]))
                fresh = len(nodes)
                nodes = np.concatenate([nodes, new_nodes[start:end]])
                rows = np.concatenate([rows, _unit(vectors[start:end])])
                a, b = _window_links(rows, nodes, fresh, window, min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                nodes, rows, start = nodes[-window:], rows[-window:], end

    return linked


def _counted(min_cosine: float):
    """Links from the vectors of one block of a group to those of another."""

    def counts(rows: pa.Table) -> pa.Table:
        asks, nodes = rows.column("asks").to_numpy(), rows.column("node").to_numpy()
        unit, copies = _unit(rows.column("vector").to_pylist()), rows.column("copies").to_numpy()
        near = unit[asks] @ unit[~asks].T >= min_cosine
        near |= np.equal.outer(nodes[asks], nodes[~asks])  # a vector and its copies, whatever rounding says
        return pa.table({"node": nodes[asks], "links": near @ copies[~asks]})

    return counts


def near_duplicate_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    passes: int = PASSES,
    window: int = WINDOW,
) -> DataFrame:
    """Group vectors by cosine similarity: ``vec_id, n_links, component_id, kept``.

    One row per input row. ``n_links`` counts the other rows at ``min_cosine`` or
    more, ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` marks the rows that carry it. Vectors that are null,
    empty, zero or hold a null, NaN or infinite component link with nothing, and
    neither do vectors of different lengths or rows without an id. Equal vectors are
    compared once. Other columns are ignored.
    """
    vector = col(vector_col).cast("array<float>")
    fit = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = table.select(col(id_col).cast("long").alias("vec_id"), F.when(fit & col(id_col).isNotNull(), vector).alias("vector"))
    rows = rows.withColumn("key", F.md5(F.array_join(F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")), ",").cast("binary")))
    distinct = materialize(
        rows.where("vector is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    hashed = distinct.select("node", "vector").mapInArrow(_projected(passes), "size int, pass int, signs long, node long, vector array<float>")
    order = ["size", "pass", "signs", "node"]
    near = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compared(window, min_cosine), "a long, b long")
    groups = materialize(connected_components(near.distinct()), "vector-groups")

    # Large groups are dealt into blocks, and every block meets every other.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(distinct, "node")
    members = materialize(
        members.select("component", "node", "vector", "copies", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")), "members"
    )
    every = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = every.select("component", F.col("own").alias("x"), F.col("other").alias("y"), F.lit(True).alias("asks"), "node", "copies", "vector")
    asked = every.select("component", F.col("other").alias("x"), F.col("own").alias("y"), F.lit(False).alias("asks"), "node", "copies", "vector")
    counts = asking.unionByName(asked).groupBy("component", "x", "y").applyInArrow(_counted(min_cosine), "node long, links long")
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"))

    named = distinct.select("key", "node", "first_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node")).withColumn("links", F.coalesce("links", "copies"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_key = materialize(named.join(smallest, "component").select("key", "links", "component_id"), "named-vectors")
    found = rows.select("vec_id", "key").join(by_key, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        (F.coalesce("links", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
