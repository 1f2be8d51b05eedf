"""Find and cut long byte strings that occur more than once in a corpus.

The sorted order of all suffixes puts equal strings next to each other. Sorting
every suffix of a large corpus would move each byte hundreds of times, so the
order is built in two steps on far fewer rows:

1. Only suffixes at anchors are sorted. The anchor of a string is the smallest
   hash of 16 bytes near its start, so equal strings have equal anchors. An anchor
   stands for a short range of string starts. Its leading tokens are two
   hashes: of the bytes that all strings of the range share, and of everything
   they cover.
2. Where anchors agree in the first token only, a repeat begins or ends nearby,
   and the strings of those ranges are sorted themselves.

Both sorts work alike: sampled splitters deal the rows to ranges, each task
sorts its range and compares neighbours, and the rows on the borders between
tasks are compared at the end. A string that a third of all documents hold is
thus spread over as many tasks as its rows fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table, text_or_empty
from strata.llm.words import ByteRanges, chunks, mixed, text_bytes

#: Bytes in a string that counts as repeated.
SPAN = 400
#: Bytes from a string's start in which its anchor lies, a power of two, and bytes hashed at each.
REACH, GRAM = 128, 16

SUFFIXES = "first long, second long, doc long, start long, stop long"


def anchored(data: np.ndarray, starts: np.ndarray) -> tuple[ByteRanges, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of string starts that share an anchor: the texts' hashes, the text of each range, the anchor, first and last start."""
    ranges = ByteRanges(data)
    size = len(data) - SPAN + 1
    nothing = np.empty(0, np.int64)
    if size <= 0:
        return ranges, nothing, nothing, nothing, nothing
    grams = mixed(ranges.grams(GRAM))
    # Hash above, position below: the smallest is the leftmost of the smallest hashes.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (least[:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:size]
    valid = np.flatnonzero(np.arange(size) + SPAN <= starts[owner + 1])
    if not len(valid):
        return ranges, nothing, nothing, nothing, nothing
    new = np.r_[True, (anchor[valid][1:] != anchor[valid][:-1]) | (owner[valid][1:] != owner[valid][:-1])]
    first = valid[new]
    last = valid[np.r_[np.flatnonzero(new)[1:] - 1, len(valid) - 1]]
    return ranges, owner[first], anchor[first], first, last


def _anchor_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for at, end in chunks(batch.column("text")):
            data, starts = text_bytes(batch.column("text")[at:end])
            ranges, owner, anchor, first, last = anchored(data, starts)
            shared = ranges.hashes(anchor, anchor + SPAN - REACH + 1)
            place = ((anchor - first) * REACH + last - first).astype(np.uint64)
            covered = mixed(ranges.hashes(first, last + SPAN) + mixed(place))
            begin = starts[owner]
            yield _suffixes(mixed(shared), covered, docs[at:end][owner], first - begin, last - begin)


def _suffixes(first: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    columns = (first.view(np.int64), second.view(np.int64), doc, start, stop)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["first", "second", "doc", "start", "stop"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep sorted suffixes that agree with a neighbour, with how far they agree.

    ``before`` and ``after`` count the leading tokens shared with the neighbour on
    that side. The first and last row of a task are kept with -1 for the side
    that only another task can tell, and with their place in the order.
    """
    task, held, before = TaskContext.get().partitionId(), None, np.array([-1])
    names = ["first", "second", "doc", "start", "stop", "before", "after", "task"]

    def kept(rows: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        which = (before != 0) | (after != 0)
        columns = [*rows[:, which], before[which], after[which], np.full(which.sum(), task)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        same = rows[0, 1:] == rows[0, :-1]
        agree = same.astype(np.int64) + (same & (rows[1, 1:] == rows[1, :-1]))
        if len(agree):
            yield kept(rows[:, :-1], np.r_[before, agree[:-1]], agree)
            before = agree[-1:]
        held = rows[:, -1:]
    if held is not None:
        yield kept(held, before, np.array([-1]))


def compare_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes that share their first token with another, with ``before`` and ``after`` as tokens shared with the neighbours."""
    ranged = suffixes.repartitionByRange("first", "second", "doc", "start").sortWithinPartitions("first", "second", "doc", "start")
    found = stored(ranged.mapInArrow(_compared, SUFFIXES + ", before long, after long, task long"), "suffixes")
    border = F.least("before", "after") < 0
    # Two rows of each task at most.
    rows = [r.asDict() for r in found.where(border).collect()]
    rows.sort(key=lambda r: (r["task"], r["before"] >= 0))
    for left, right in zip(rows, rows[1:]):
        if left["after"] < 0 and right["before"] < 0:
            same = left["first"] == right["first"]
            left["after"] = right["before"] = same + (same and left["second"] == right["second"])
    fixed = [{k: max(0, v) if k in ("before", "after") else v for k, v in r.items()} for r in rows]
    borders = suffixes.sparkSession.createDataFrame([tuple(r[c] for c in found.columns) for r in fixed], found.schema)
    return found.where(~border).union(borders.where("before + after > 0")).drop("task")


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single string of the ranges in ``open``."""
    for batch in batches:
        docs, open_ = batch.column("doc").to_numpy(), batch.column("open").to_pylist()
        for row, spans in enumerate(open_):
            if spans:
                ranges = ByteRanges(text_bytes(batch.column("text")[row : row + 1])[0])
                at = np.unique(np.concatenate([np.arange(start, stop + 1) for start, stop in spans]))
                yield _suffixes(mixed(ranges.hashes(at, at + SPAN)), np.zeros(len(at), np.uint64), np.full(len(at), docs[row]), at, at)


def removed_spans(starts: list[list[int]]) -> list[list[int]]:
    """Disjoint byte ranges [start, end) covered by strings that start within the given ranges."""
    out: list[list[int]] = []
    for start, stop in sorted(starts):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop + SPAN)
        else:
            out.append([start, stop + SPAN])
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("doc", pa.int64()), ("removed", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())])
    for batch in batches:
        rows = []
        for doc, text, *starts in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "whole", "single"))):
            spans = removed_spans([s for part in starts for s in part or ()])
            if spans:
                data, edges = text.encode(), [0, *(x for span in spans for x in span), None]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"doc": doc, "removed": spans, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, schema=kinds)


def cut_repeats(texts: DataFrame) -> DataFrame:
    """Texts without the strings of SPAN bytes that start at more than one place of the corpus.

    ``texts`` has a long ``doc``, the same for rows that are the same, and ``text``
    without nulls. The result has a row for each ``doc`` that loses bytes:
    ``removed``, the disjoint byte ranges [start, end), and ``kept``, the remaining
    bytes, which can end inside a character. All strings are judged on the texts
    as given. Texts shorter than SPAN lose nothing.
    """
    suffixes = texts.select("doc", "text").mapInArrow(_anchor_suffixes, SUFFIXES)
    found = compare_suffixes(suffixes)
    whole = F.greatest("before", "after") == 2
    # A range that repeats as a whole is compared further only where the order goes on to a different one.
    further = ~whole | (F.col("before") == 1) | (F.col("after") == 1)
    span = F.array("start", "stop")
    of_doc = found.groupBy("doc").agg(
        F.collect_list(F.when(whole, span)).alias("whole"), F.collect_list(F.when(further, span)).alias("open")
    )
    held = stored(texts.select("doc", "text").join(of_doc, "doc").dropDuplicates(["doc"]), "texts-with-repeats")
    single = compare_suffixes(held.mapInArrow(_strings, SUFFIXES))
    single = single.where(F.greatest("before", "after") == 2).groupBy("doc").agg(F.collect_list(span).alias("single"))
    return held.select("doc", "text", "whole").join(single, "doc", "left").mapInArrow(
        _cut, "doc long, removed array<array<long>>, kept binary"
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses if repeated strings are cut, and a digest of what is left."""
    docs = table(spark, base_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    cut = cut_repeats(docs).select(
        "doc",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("cut_sha256"),
    )
    whole = docs.select(
        "doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256")
    )
    return whole.join(cut, "doc", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
