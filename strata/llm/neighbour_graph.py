"""Build a graph of near vectors by asking neighbours for their neighbours.

Random projections give every vector some first neighbours. Then each round
gathers, at every vector, the vectors it points to and some that point to it,
and introduces them to each other: whoever is nearer to another than that
one's worst neighbour so far takes its place (NN-descent), until a round changes
few neighbours. Rounds are joins between the table of edges and the table of
vectors. Vectors travel as one byte for each dimension, or in full where their
neighbours are so near that rounding would blur which is nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import discard, stored

#: Neighbours of each vector, and vectors pointing to it that join a round.
NEIGHBOURS, REVERSE = 20, 20
#: Random orders that give the first neighbours, and the length of the runs compared in each.
ORDERS, RUN = 3, 800
#: Rounds go on while they change more than this share of all neighbours.
FEW_CHANGES = 0.02
#: A vector travels in full if its neighbours are nearer than this many times its rounding error.
BLURRED = 16
#: New neighbours that one meeting offers to each vector at most.
OFFERS = 3

EDGES = "node long, neighbour long, distance double, fresh boolean"
VECTORS = "node long, full binary, rounded binary, blur double"


def packed(node: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    """Vectors in both forms in which they travel, and the squared distance below which the rounded one blurs."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    steps = np.round(vectors / scale).astype(np.int8)
    blur = BLURRED**2 * ((vectors - steps * scale) ** 2).sum(axis=1)
    single = vectors.astype(np.float32)
    full = [s.tobytes() if same else v.tobytes() for s, v, same in zip(single, vectors, (single == vectors).all(axis=1))]
    rounded = [s.tobytes() + v.tobytes() for s, v in zip(scale, steps)]
    columns = [node, pa.array(full, pa.binary()), pa.array(rounded, pa.binary()), pa.array(blur, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, names=["node", "full", "rounded", "blur"])


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors from any of their forms, which differ in length."""
    values = column.to_pylist()
    lengths = np.array([len(v) for v in values])
    out = np.empty((len(values), dimensions))
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        data = np.frombuffer(b"".join([values[i] for i in which]), np.uint8).reshape(-1, length)
        if length == 8 + dimensions:
            out[which] = data[:, 8:].view(np.int8) * data[:, :8].copy().view(np.float64)
        else:
            out[which] = data.view(np.float32 if length == 4 * dimensions else np.float64)
    return out


def _distances(vectors: np.ndarray) -> np.ndarray:
    """Squared distances; taken from the centre, so that those between almost equal vectors keep their digits."""
    vectors = vectors - vectors.mean(axis=0)
    squares = (vectors**2).sum(axis=1)
    found = np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(found, np.inf)
    return found


def _edges(node: np.ndarray, neighbour: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(node, pa.int64()), pa.array(neighbour, pa.int64()), pa.array(distance, pa.float64())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(node), bool))], names=["node", "neighbour", "distance", "fresh"])


def _nearest(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest neighbours of each node; those known before are not ``fresh``."""
    order = Window.partitionBy("node").orderBy("distance", "fresh", "neighbour")
    once = edges.groupBy("node", "neighbour").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    return once.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= keep).drop("_rank")


def _first_neighbours(vectors: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Neighbours within short runs of one random order of the vectors."""
    planes = np.random.default_rng(seed).standard_normal((dimensions, 16))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = _matrix(batch.column("data"), dimensions) @ planes
                code = ((sides[:, :-1] > 0) << np.arange(15)).sum(axis=1)
                keys = [pa.array(code, pa.int64()), pa.array(sides[:, -1], pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=[*batch.schema.names, "code", "side"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, data in _runs(batches, dimensions):
            keep = min(NEIGHBOURS, len(node) - 1)
            if keep:
                found = _distances(data)
                near = np.argpartition(found, keep - 1, axis=1)[:, :keep]
                yield _edges(np.repeat(node, keep), node[near].ravel(), np.take_along_axis(found, near, 1).ravel())

    placed = vectors.select("node", F.col("full").alias("data")).mapInArrow(place, "node long, data binary, code long, side double")
    order = ["code", "side", "node"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(meet, EDGES)


def _runs(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in runs of RUN, the last one shorter."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = batch.column("node").to_numpy(), _matrix(batch.column("data"), dimensions)
            held = rows if held is None else tuple(np.concatenate(pair) for pair in zip(held, rows))
            while len(held[0]) >= 2 * RUN:
                yield held[0][:RUN], held[1][:RUN]
                held = held[0][RUN:], held[1][RUN:]
    if held is not None:
        yield held


def _introduced(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Let the vectors gathered at each place meet; rows arrive sorted by place."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        places = held.column("place").to_numpy()
        done = int(np.searchsorted(places, places[-1]))
        if done:
            yield from _meetings(held.slice(0, done), dimensions)
            held = held.slice(done)
    if held is not None:
        yield from _meetings(held, dimensions)


def _meetings(rows: pa.RecordBatch, dimensions: int) -> Iterator[pa.RecordBatch]:
    places, node, worst = (rows.column(c).to_numpy() for c in ("place", "node", "worst"))
    vectors = _matrix(rows.column("data"), dimensions)
    edges = np.flatnonzero(np.r_[True, places[1:] != places[:-1], True])
    offers: list[tuple[np.ndarray, ...]] = []
    for start, end in zip(edges[:-1], edges[1:]):
        found = _distances(vectors[start:end])
        found[found >= worst[start:end, None]] = np.inf
        take = min(OFFERS, end - start - 1)
        if take:
            near = np.argpartition(found, take - 1, axis=1)[:, :take]
            value = np.take_along_axis(found, near, 1)
            who, which = np.nonzero(value < np.inf)
            offers.append((node[start + who], node[start + near[who, which]], value[who, which]))
    if offers:
        yield _edges(*(np.concatenate(column) for column in zip(*offers)))


def _links(graph: DataFrame, reverse: int) -> DataFrame:
    """Each node's neighbours and up to ``reverse`` random nodes that have it as a neighbour, as ``place`` and ``node``."""
    order = Window.partitionBy("neighbour").orderBy(F.xxhash64("node", "neighbour"), "node")
    back = graph.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= reverse)
    forth = graph.select(F.col("node").alias("place"), F.col("neighbour").alias("node"))
    return forth.union(back.select(F.col("neighbour").alias("place"), "node")).distinct()


def neighbour_graph(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Links between near vectors, as ``place`` and ``node``, both ways.

    ``vectors`` has a long ``node``, each once, and the vector as :func:`packed` gives it.
    """
    first = reduce(DataFrame.union, (_first_neighbours(vectors, dimensions, seed) for seed in range(ORDERS)))
    graph = stored(_nearest(first, NEIGHBOURS), "neighbours")
    edges = graph.count()
    changed = edges
    while changed > FEW_CHANGES * edges:
        known = graph.groupBy("node").agg(F.max("distance").alias("worst"))
        data = F.when(F.col("worst") < F.col("blur"), F.col("full")).otherwise(F.col("rounded"))
        guests = vectors.join(known, "node").select("node", "worst", data.alias("data"))
        gathered = _links(graph, REVERSE).union(vectors.select(F.col("node").alias("place"), "node")).join(guests, "node")
        met = gathered.select("place", "node", "worst", "data").repartition("place").sortWithinPartitions("place")
        offers = met.mapInArrow(lambda batches: _introduced(batches, dimensions), EDGES)
        before, graph = graph, stored(_nearest(graph.withColumn("fresh", F.lit(False)).union(offers), NEIGHBOURS), "neighbours")
        changed = graph.where("fresh").count()
        discard(before)
    return _links(graph, REVERSE)
