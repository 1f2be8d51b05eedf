"""Group documents whose word shingles overlap, exactly and without comparing all pairs.

Equal shingle sets are one node from the start. The others are found through
index lists: a set appears in the lists of its first few shingles only, in an
order that puts frequent shingles last, and two sets above the threshold always
share one of those lists. Three kinds of skipping keep the lists cheap:

* of lists with the same members, such as those of a passage that the same texts
  share, one is kept;
* a list is cut into blocks by set size. Only equal and neighbouring blocks can
  hold similar sets, the others are skipped by position;
* a first look compares each set only with the one before it and with the list's
  hub, the set found in most lists. What that finds answers for the rest: a set
  that is already grouped with a highly similar one needs no comparison with the
  other members of its group, so the second look takes only pairs whose groups
  still differ.

A list of thousands of near copies thus costs about as many comparisons as it
has members. Before two sets are compared whole, a small parity map of each
gives a lower bound on their difference, so texts that share one passage only
are told apart without reading them again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import discard, stored, table, text_or_empty
from strata.llm.components import components
from strata.llm.words import SPACED, Words, chunks, mixed, words

#: Shingle frequencies are counted in 2**BITS cells, passed around in rows of 2**ROW_BITS.
BITS, ROW_BITS = 22, 12
#: Bits of a set's parity map.
PARITY = 1024
#: Up to so many ids of wanted texts are sent to the texts; more of them are joined by a shuffle.
SENT_IDS = 2_000_000


def shingles(text: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; fewer words than ``n`` are one shingle, none give none."""
    grams = text.grams(n)
    for start, end in zip(text.first[:-1].tolist(), text.first[1:].tolist()):
        if end - start >= n:
            yield np.unique(grams[start : end - n + 1])
        elif end > start:
            yield Words(text.hashes[start:end], np.array([0, end - start])).grams(end - start) ^ np.uint64(end - start)
        else:
            yield np.empty(0, np.uint64)


def shingle_frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How often the shingles of each cell occur in all texts.

    Every task counts its own texts into one fixed table of cells and passes it
    on in rows; the rows of a cell range are summed as they stream by.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for at, end in chunks(batch.column(0)):
                text = words(batch.column(0)[at:end], SPACED)
                cells += np.bincount((text.grams(n) >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
        rows = np.minimum(cells, 2**16 - 1).astype(np.uint16).reshape(-1, 1 << ROW_BITS)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(len(rows)), pa.int32()), "cells": pa.array([r.tobytes() for r in rows], pa.binary())}
        )

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.uint16).astype(np.int64)
        capped = [np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "cells": pa.array(capped, pa.binary())})

    schema = "part int, cells binary"
    rows = texts.mapInArrow(count, schema).repartition("part").mapInArrow(sum_up, schema).collect()
    found = np.zeros(1 << BITS, np.uint32)
    for r in rows:
        found[r.part << ROW_BITS : (r.part + 1) << ROW_BITS] = np.frombuffer(r.cells, np.uint32)
    return found


def shingle_sets(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Each row's set as a node hash, its size, its parity map, and enough of its first shingles to meet every similar set."""
    sent = rows.sparkSession.sparkContext.broadcast(shingle_frequencies(rows.select("text"), n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, nodes, firsts, parities = batch.column("text"), [], [], [], []
            for at, end in chunks(texts):
                for found in shingles(words(texts[at:end], SPACED), n):
                    size = len(found)
                    often = sent.value[(found >> np.uint64(64 - BITS)).astype(np.int64)]
                    kept = np.argsort(often, kind="stable")[: size - (percent * size + 99) // 100 + 1 if size else 0]
                    sizes.append(size)
                    nodes.append(_node(found))
                    firsts.append(found[kept].view(np.int64))
                    odd = np.bincount((found % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(firsts, pa.list_(pa.int64())),
                    pa.array(parities, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "node", "firsts", "parity"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(describe, f"id {kind}, n_shingles long, node long, firsts array<long>, parity array<long>")


def _node(found: np.ndarray) -> int:
    """One hash for a whole set."""
    total = mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def _packed_texts(rows: DataFrame, n: int) -> DataFrame:
    """Each row's text, compressed, by the node of its shingle set. A set itself would take three times the room."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for at, end in chunks(texts):
                nodes = [_node(found) for found in shingles(words(texts[at:end], SPACED), n)]
                packed = [zlib.compress(text.as_buffer(), 1) for text in texts[at:end]]
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "packed": pa.array(packed, pa.binary())})

    return rows.select("text").mapInArrow(pack, "node long, packed binary")


def _shared(posts: DataFrame, percent: int) -> DataFrame:
    """Index entries (shingle, n_shingles, node) whose shingle has another entry of a size close enough.

    Entries are sorted by shingle and size and compared with their neighbours: if
    any entry of the list is close enough, the one beside it is. A long list is
    spread over tasks. The first and last entry of
    a task are kept in any case.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, same = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            next_same = (rows[0, 1:] == rows[0, :-1]) & (100 * rows[1, :-1] >= percent * rows[1, 1:])
            kept = rows[:, :-1][:, np.r_[same, next_same[:-1]] | next_same] if rows.shape[1] > 1 else rows[:, :0]
            held, same = rows[:, -1:], bool(next_same[-1]) if len(next_same) else same
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=batch.schema.names)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["shingle", "n_shingles", "node"])

    ranged = posts.select("shingle", "n_shingles", "node").repartitionByRange("shingle", "n_shingles", "node")
    return ranged.sortWithinPartitions("shingle", "n_shingles", "node").mapInArrow(keep, "shingle long, n_shingles long, node long")


def _different(posts: DataFrame) -> DataFrame:
    """One of all index lists with the same members, as the others would only give the same pairs again."""
    members = (F.count("*").alias("n"), F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y"))
    lists = posts.groupBy("shingle").agg(*members).where("n > 1")
    return posts.join(lists.groupBy("n", "x", "y").agg(F.min("shingle").alias("shingle")), "shingle", "left_semi")


def _with_hub(posts: DataFrame) -> DataFrame:
    """Pairs of each set in a list and the list's hub, the set that is in most lists.

    A text from which many near copies were made shares more lists than any copy,
    as each copy has changes of its own. Copies too different from each other thus
    still meet in the text between them.
    """
    lists = posts.join(posts.groupBy("node").agg(F.count("*").alias("lists")), "node")
    hubs = lists.groupBy("shingle").agg(F.max(F.struct("lists", "node")).alias("hub"))
    return _ordered(posts.join(hubs, "shingle").select(F.col("node").alias("a"), F.col("hub.node").alias("b")))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different nodes once, the smaller one first."""
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _beside(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that stand next to each other in a list sorted by size."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 1), np.int64)
        for batch in batches:
            now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([last, now], axis=1)
            (shingle, size, node), last = rows, rows[:, -1:]
            near = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (size[:-1] > 0)
            pairs = np.unique(np.stack([node[:-1][near], node[1:][near]]), axis=1)
            yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})

    ranged = posts.select("shingle", "n_shingles", "node").repartitionByRange("shingle", "n_shingles", "node")
    return _ordered(ranged.sortWithinPartitions("shingle", "n_shingles", "node").mapInArrow(pair, "a long, b long"))


def _may_be_similar(m: str, x: str, n: str, y: str, percent: int) -> Column:
    """Whether sets of sizes ``m`` and ``n`` with parity maps ``x`` and ``y`` can overlap enough.

    Each bit in which the maps differ is at least one shingle that only one set has.
    """
    odd = reduce(add, (F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(PARITY // 64)))
    return (100 * F.least(m, n) >= percent * F.greatest(m, n)) & ((100 + percent) * odd <= (100 - percent) * (F.col(m) + F.col(n)))


def _across(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a list, are not in one group yet and may be similar.

    A block is a little wider than the largest ratio of two similar sets' sizes, so
    the larger set is in the smaller one's block or in the next.
    """
    block = F.floor(F.ln("n_shingles") / math.log(101 / percent))
    own = [F.col(c) for c in ("shingle", "node", "group", "id", "n_shingles", "parity")]
    smaller = lists.select(*own, F.explode(F.array(block, block + 1)).alias("block")).toDF("shingle", *"agimx", "block")
    larger = lists.select(*own, block.alias("block")).toDF("shingle", *"bhjny", "block")
    in_order = (F.col("m") < F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("a") < F.col("b")))
    apart = in_order & (F.col("g") != F.col("h")) & _may_be_similar("m", "x", "n", "y", percent)
    same = (smaller["shingle"] == larger["shingle"]) & (smaller["block"] == larger["block"])
    return smaller.join(larger, same & apart).select("a", "b", "i", "j").distinct()


def _overlapping(pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs ``a`` and ``b`` whose packed texts ``x`` and ``y`` have enough shingles in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for both in zip(batch.column("x"), batch.column("y")):
                texts = pa.array([zlib.decompress(text.as_buffer()) for text in both], pa.binary())
                x, y = shingles(words(texts, SPACED), n)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs of nodes ``a`` and ``b`` whose whole sets overlap enough; ``i`` and ``j`` are ids of rows with these sets."""
    pairs = stored(pairs, "close-pairs")
    wanted = stored(pairs.select(F.col("i").alias("id")).union(pairs.select("j")).distinct(), "wanted-texts")
    few = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
    texts = stored(_packed_texts(rows.join(few, rows["id"].eqNullSafe(few["id"]), "left_semi"), n), "packed-texts")
    both = (
        pairs.select("a", "b")
        .join(texts.select(F.col("node").alias("a"), F.col("packed").alias("x")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("packed").alias("y")), "b")
    )
    found = stored(_overlapping(both, n, percent), "similar-pairs")
    discard(pairs, wanted, texts)
    return found


def group_similar(rows: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of rows linked by similar texts: ``id``, ``n_shingles`` and ``component_id`` for each row.

    ``rows`` has columns ``id`` and ``text``. Two rows are linked if their sets of
    ``n``-word shingles share at least ``percent`` of their union; a text of fewer
    words is one shingle. ``component_id`` is the smallest id that a row reaches
    over links, itself included. Null texts and texts without words are linked
    with nothing. Repeated rows and repeated ids each keep their row.
    """
    rows = rows.select("id", text_or_empty().alias("text"))
    sets = stored(shingle_sets(rows, n, percent), "shingle-sets")
    full = sets.where("n_shingles > 0")
    firsts = full.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("firsts").alias("firsts"))
    lists = stored(_shared(firsts.select("node", "n_shingles", F.explode("firsts").alias("shingle")), percent), "shingle-lists")
    posts = stored(_different(lists), "different-lists")
    discard(lists)
    about = full.join(posts.select("node").distinct(), "node", "left_semi").groupBy("node")
    about = stored(
        about.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")), "list-nodes"
    )

    first = about.select(F.col("node").alias("a"), F.col("id").alias("i"), F.col("n_shingles").alias("m"), F.col("parity").alias("x"))
    second = about.select(F.col("node").alias("b"), F.col("id").alias("j"), F.col("n_shingles").alias("n"), F.col("parity").alias("y"))
    likely = _beside(posts, percent).union(_with_hub(posts)).distinct()
    likely = likely.join(first, "a").join(second, "b").where(_may_be_similar("m", "x", "n", "y", percent))
    near = _similar(likely.select("a", "b", "i", "j"), rows, n, percent)

    grouped = posts.select("shingle", "node").join(components(near), "node", "left").withColumn("group", F.coalesce("component", "node"))
    split = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_ = stored(grouped.join(split.select("shingle"), "shingle").join(about, "node").drop("component"), "open-lists")
    links = near.union(_similar(_across(open_, percent), rows, n, percent))
    discard(posts, about, open_)

    named = full.select("id", "node").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_node = named.select("node", "component").distinct().join(smallest, "component").select("node", "component_id")
    linked = full.join(of_node, "node").select("id", "n_shingles", "component_id")
    return linked.union(sets.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents: nine tenths of their three-word shingles in common."""
    docs = table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return group_similar(docs, n=3, percent=90).withColumnRenamed("id", "doc_id")
