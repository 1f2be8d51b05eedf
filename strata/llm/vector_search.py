"""Nearest neighbours by greedy search over a graph of near vectors.

Searches start at the query's own place in the graph. In each round a search
looks at the neighbours of all places it has not visited yet among its best
ones so far, until none is left. Searches run together: a round is a join of
the places reached with the graph and the vectors. Some queries are also
compared with all vectors; while searches miss too many of their neighbours,
they are repeated with more places kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import discard, stored, table
from strata.llm.neighbour_graph import NEIGHBOURS, VECTORS, neighbour_graph, packed

#: Best places that a search keeps at first; more find more of the true neighbours.
WIDTH = 400
#: Queries compared with all vectors, and the share of their neighbours that searches must find.
COMPARED, RECALL = 200, 0.95
#: Searches that run together; their vectors are sent to all executors.
TOGETHER = 50_000

FOUND = "query long, place long, first long, distance double"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components, none null or not finite, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield packed(batch.column("node"), np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64))


def _search(queries: DataFrame, graph: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The best places of each query, as ``query``, ``place``, ``first`` and ``distance``.

    ``queries`` has ``query``, ``place``, ``first`` and ``vector``. Of places at the
    same distance, those with the smallest id, ``first``, are better.
    """
    rows = queries.orderBy("query").collect()
    if not rows:
        return queries.select("query", "place", "first", F.lit(0.0).alias("distance"))
    spark = queries.sparkSession
    numbers = np.array([r["query"] for r in rows])
    vectors = np.array([r["vector"] for r in rows], np.float64)
    worst = np.full(len(rows), np.inf)
    found = stored(queries.select("query", "place", "first", F.lit(0.0).alias("distance"), F.lit(False).alias("visited")), "search")
    best = Window.partitionBy("query").orderBy("distance", "first", "place")
    while True:
        sent = spark.sparkContext.broadcast((numbers, vectors, worst))

        def measure(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            numbers, vectors, worst = sent.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                asked = batch.column("queries")
                of_row = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
                query = np.searchsorted(numbers, asked.flatten().to_numpy())
                here = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
                for part in np.array_split(np.arange(len(query)), len(query) // 20_000 + 1):
                    distance = np.sqrt(((vectors[query[part]] - here[of_row[part]]) ** 2).sum(axis=1))
                    near = distance <= worst[query[part]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query": pa.array(numbers[query[part][near]], pa.int64()),
                            "place": batch.column("place").take(pa.array(of_row[part][near])),
                            "first": batch.column("first").take(pa.array(of_row[part][near])),
                            "distance": pa.array(distance[near], pa.float64()),
                        }
                    )

        reached = found.where(~F.col("visited")).join(graph, "place").select("query", F.col("node").alias("place"))
        asked = reached.groupBy("place").agg(F.collect_set("query").alias("queries")).join(places, "place")
        new = asked.select("place", "first", "queries", "vector").mapInArrow(measure, FOUND)
        every = found.withColumn("visited", F.lit(True)).unionByName(new.withColumn("visited", F.lit(False)))
        once = every.groupBy("query", "place", "first").agg(F.min("distance").alias("distance"), F.max("visited").alias("visited"))
        before, found = found, stored(once.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= width).drop("_rank"), "search")
        discard(before)
        state = found.groupBy("query").agg(F.max("distance").alias("worst"), F.count("*").alias("n"), F.min("visited").alias("done"))
        rounds = state.orderBy("query").collect()
        if all(r.done for r in rounds):
            return found
        worst = np.array([r.worst if r.n >= width else np.inf for r in rounds])


def _compared(queries: DataFrame, places: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest places of each query among all places, in the form of :func:`_search`."""
    rows = queries.collect()
    numbers = np.array([r["query"] for r in rows], np.int64)
    sent = queries.sparkSession.sparkContext.broadcast((numbers, np.array([r["vector"] for r in rows], np.float64)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, vectors = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            here = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
            place, first = batch.column("place").to_numpy(), batch.column("first").to_numpy()
            for number, vector in zip(numbers, vectors):
                distance = np.sqrt(((vector - here) ** 2).sum(axis=1))
                # All that tie with the last one kept go on.
                near = distance <= np.partition(distance, min(keep, len(distance)) - 1)[min(keep, len(distance)) - 1]
                columns = [pa.array(np.full(near.sum(), number)), pa.array(place[near]), pa.array(first[near]), pa.array(distance[near])]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "place", "first", "distance"])

    found = places.select("place", "first", "vector").mapInArrow(measure, FOUND)
    return _first_places(found, keep)


def _first_places(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "first", "place")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= keep).select("query", "place", "first", "distance")


def _wide_enough(near: DataFrame, true: DataFrame) -> bool:
    """Whether searches found enough of the true nearest places; others at the same distance count as well."""
    last = true.groupBy("query").agg(F.max("distance").alias("last"), F.count("*").alias("n"))
    hits = near.join(F.broadcast(last), "query").where("distance <= last").groupBy("query", "n").count()
    found = hits.agg(F.sum(F.least("count", "n"))).first()[0] or 0
    return found >= RECALL * true.count()


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, width: int = WIDTH) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has a long ``vec_id`` and an array ``embedding``, all usable ones
    equally long; ``is_query`` picks the queries. ``score`` is the Euclidean
    distance in double precision, ties go to the smaller id. Null ids, null or
    zero vectors and those with null or non-finite components take no part. Equal
    vectors are one place of the graph, so any number of copies leaves room for
    others; all copies that can be among the ``k`` nearest are listed. Rows that
    repeat an id with the same vector count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    firsts = rows.groupBy("vector").agg(F.min("vec_id").alias("first"))
    # An id that comes with several vectors would name several places; the hash keeps them apart.
    firsts = stored(firsts.select(F.xxhash64("first", "vector").alias("place"), "first", "vector"), "places")
    named = stored(rows.join(firsts, "vector").select("vec_id", "place", "is_query").distinct(), "members")
    one = firsts.select(F.size("vector").alias("n")).first()
    if one is None:
        return named.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    data = stored(firsts.withColumnRenamed("place", "node").mapInArrow(_packed, VECTORS), "packed-vectors")
    graph = stored(neighbour_graph(data, one.n), "neighbour-graph")

    members = named.withColumn("_copy", F.row_number().over(Window.partitionBy("place").orderBy("vec_id")))
    members = members.where(F.col("_copy") <= k + 1).select("place", F.col("vec_id").alias("found_id"))
    asking = named.where("is_query").select("place").distinct().join(firsts, "place")
    blocks = max(1, -(-asking.count() // TOGETHER))
    results, total, width = [], firsts.count(), max(width, k + 1)
    for block in range(blocks):
        part = asking.where(F.pmod("place", F.lit(blocks)) == block).select(F.col("place").alias("query"), "place", "first", "vector")
        # A query's own place and k others hold its k nearest.
        near = _search(part, graph, firsts, width) if width < total else _compared(part, firsts, k + 1)
        if not block and width < total:
            # Places are hashes, so the first ones are a random choice.
            true = stored(_compared(part.orderBy("place").limit(COMPARED), firsts, k + 1), "true-neighbours")
            while width < total and not _wide_enough(near, true):
                discard(near)
                # Searches that look at about as many places as there are cost more than comparing all.
                width = 2 * width if 2 * width * NEIGHBOURS < total else total
                near = _search(part, graph, firsts, width) if width < total else _compared(part, firsts, k + 1)
        results.append(_first_places(near, k + 1))
    listed = reduce(DataFrame.union, results).join(members, "place")
    queries = named.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("place").alias("query")).distinct()
    pairs = queries.join(listed, "query").where("query_id <> found_id")
    order = Window.partitionBy("query_id").orderBy("distance", "found_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found_id").alias("vec_id"), F.col("distance").alias("score"))
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id, searched among all vectors."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
