"""Find benchmark passages in documents by winnowing.

A passage counts as found where ten consecutive words of an item stand in a
document. Of every ten words, both sides keep the smallest hash of the six-word
sequences inside as a fingerprint, so a shared window always shares its
fingerprint, while runs of windows mostly have one fingerprint between them.
Windows whose fingerprints meet are then compared whole. Items of fewer than
ten words are one window each and are looked up by their own length.

The items are joined to the documents on the map side: their index is sent to
the executors and no text is shuffled. It is built in passes of a bounded
size, so a benchmark collection of any size works, with one scan for each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import table, text_or_empty
from strata.llm.words import ALPHANUMERIC, Words, chunks, words

#: Consecutive words that make a hit.
WINDOW = 10
#: Words in a fingerprint's sequence.
GRAM = 6
#: Bytes of benchmark text in one pass; its index takes about ten times as many.
PASS_BYTES = 16 << 20

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]
)


def fingerprints(text: Words) -> np.ndarray:
    """For each possible window start, the smallest hash of the sequences in that window."""
    grams = text.grams(GRAM)
    size = max(0, len(text.hashes) - WINDOW + 1)
    smallest = grams[:size].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(smallest, grams[k : k + size], out=smallest)
    return smallest


def contained(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``within``."""
    if not len(within):
        return np.zeros(len(values), bool)
    return within[np.minimum(np.searchsorted(within, values), len(within) - 1)] == values


class ItemIndex:
    """The windows of some benchmark items, by their length in words."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids = ids
        long = found.room(WINDOW)
        self.prints = np.unique(fingerprints(found)[long])
        owner = np.repeat(np.arange(len(ids)), found.counts)
        self.windows = {}
        for n in range(1, WINDOW + 1):
            which = found.room(n) & ((found.counts == n) | (n == WINDOW))[owner[: max(0, len(owner) - n + 1)]]
            if which.any():
                hashes, items = found.grams(n)[which], owner[: len(which)][which]
                order = np.lexsort((items, hashes))
                self.windows[n] = hashes[order], items[order]

    def find(self, text: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each window of the texts that is also an item's: its first word, its length and the items."""
        for n, (hashes, items) in self.windows.items():
            starts = np.flatnonzero(text.room(n))
            if n == WINDOW:
                prints = fingerprints(text)[starts]
                change = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]]) if len(prints) else np.empty(0, int)
                met = contained(prints[change], self.prints)
                starts = starts[np.repeat(met, np.diff(np.r_[change, len(prints)]))]
            grams = text.grams(n)[starts]
            hit = contained(grams, hashes)
            low, high = np.searchsorted(hashes, grams[hit]), np.searchsorted(hashes, grams[hit], side="right")
            for start, a, b in zip(starts[hit].tolist(), low, high):
                yield start, n, items[a:b]


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, with touching and overlapping ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _search(texts: pa.Array, before: list[dict] | None, index: ItemIndex) -> list[dict]:
    """What the index finds in each text, added to what earlier passes found."""
    rows = []
    for at, end in chunks(texts):
        text = words(texts[at:end], ALPHANUMERIC)
        part = [{"n_words": n, "hit_spans": [], "hit_items": []} for n in text.counts.tolist()]
        items: dict[int, set[int]] = {}
        for start, n, which in index.find(text):
            doc = int(np.searchsorted(text.first, start, side="right")) - 1
            first = start - int(text.first[doc])
            part[doc]["hit_spans"].append([first, first + n])
            items.setdefault(doc, set()).update(which.tolist())
        for doc, found in items.items():
            part[doc]["hit_items"] = sorted({index.ids[i] for i in found if index.ids[i] is not None})
        rows += part
    for i, row in enumerate(rows):
        earlier = before[i] if before else {"hit_spans": [], "hit_items": []}
        if row["hit_spans"]:
            row["hit_spans"] = merged(earlier["hit_spans"] + row["hit_spans"])
            row["hit_items"] = sorted({*earlier["hit_items"], *row["hit_items"]})
        elif before:
            rows[i] = earlier
    return rows


def find_passages(rows: DataFrame, items: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``rows`` with a struct column ``found``: ``n_words``, ``hit_spans`` and ``hit_items``.

    ``rows`` has a column ``text``; ``items`` has ``item_id`` and ``text``.
    ``hit_spans`` are the disjoint word ranges [start, end) that items cover,
    ``hit_items`` the ids of those items as text, each once and in order. Null
    texts have no words, and items without words match nothing. An item without
    an id marks words but is not listed. Rows keep all their columns; a column
    ``found`` is replaced.
    """
    spark = rows.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    rows = rows.drop("found").withColumn("text", text_or_empty())
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in part], [r.text for r in part]))
        rows = _searched(rows, sent)
    return rows


def _searched(rows: DataFrame, index) -> DataFrame:
    """One pass over ``rows`` with a broadcast index."""
    kept = [c for c in rows.columns if c != "found"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("hit_spans", pa.list_(pa.list_(pa.int64()))),
                ("hit_items", pa.list_(pa.string())),
            ]
        )
        for batch in batches:
            before = batch.column("found").to_pylist() if "found" in batch.schema.names else None
            found = pa.array(_search(batch.column("text"), before, index.value), kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, "found"])

    return rows.mapInArrow(search, T.StructType([*rows.select(kept).schema.fields, T.StructField("found", FOUND)]))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the words that benchmark items cover and a digest of those items' ids."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, base_dir, "benchmark"))
    hits = F.aggregate("found.hit_spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "found.n_words",
        hits.alias("n_hit"),
        F.size("found.hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.hit_items", ","), 256).alias("items_sha256"),
        (F.size("found.hit_spans") > 0).alias("contaminated"),
    )
