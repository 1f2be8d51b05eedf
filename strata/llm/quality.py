"""Score documents for quality from statistics of their text.

The statistics are shares of character classes, word and line lengths and
repetition; nothing about a document but its text enters a score. The trees are
fitted on a bounded sample of labelled documents and sent to the executors,
which score every document where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.boosting import fit
from strata.llm.common import held_out, table, text_or_empty
from strata.llm.words import SPACED, chunks, text_bytes, words

#: Labelled documents that the trees are fitted on at most.
TRAINING_ROWS = 40_000
#: Scores from here on count as good.
GOOD = 0.3
#: Every fifth document, by its id's checksum, is kept out of training.
FOLDS, HELD_OUT = 5, 0

#: Character classes whose shares of a text are statistics; all bytes beyond ASCII are one more.
CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\n\r",
    ".,",
    "!?",
    ":;",
    "#$%&*",
    "|<>{}[]\\/=_~^+",
    "'\"`()-",
)
_CLASS = np.full(256, len(CLASSES), np.int64)
_CLASS[:128] = len(CLASSES) + 1  # control characters and what else is left
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members.encode())] = _number


def _distinct(values: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each owner, its distinct values and how often its most frequent one occurs."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])]) if len(values) else np.empty(0, int)
    most = np.zeros(size)
    np.maximum.at(most, owner[starts], np.diff(np.r_[starts, len(values)]))
    return np.bincount(owner[starts], minlength=size), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    data, starts = text_bytes(texts)
    size, lengths = len(texts), np.diff(starts)
    owner = np.repeat(np.arange(size), lengths)
    kinds = len(CLASSES) + 2
    shares = np.bincount(owner * kinds + _CLASS[data], minlength=size * kinds).reshape(size, kinds) / np.maximum(lengths, 1)[:, None]
    found = words(texts, SPACED)
    counts = found.counts
    of_word = np.repeat(np.arange(size), counts)
    distinct, most = _distinct(found.hashes, of_word, size)
    inside = found.room(3)
    triples = np.maximum(counts - 2, 0)
    distinct_triples, most_triples = _distinct(found.grams(3)[inside], of_word[: len(inside)][inside], size)
    lines = np.bincount(owner[data == 0x0A], minlength=size) + 1
    return np.column_stack(
        [
            shares,
            np.log1p(lengths),
            np.log1p(counts),
            lengths / np.maximum(counts, 1),
            counts / lines,
            distinct / np.maximum(counts, 1),
            most / np.maximum(counts, 1),
            distinct_triples / np.maximum(triples, 1),
            most_triples / np.maximum(triples, 1),
        ]
    )


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end in chunks(batch.column("text")):
            found = statistics(batch.column("text")[at:end])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at:end], pa.array(list(found), pa.list_(pa.float64()))], names=["doc_id", "statistics"]
            )


def score_quality(rows: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 11) -> DataFrame:
    """``rows`` with ``score``, the probability from 0 to 1 that a text is good.

    ``rows`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1
    good, 0 bad, null unknown). At most ``training_rows`` labelled documents are
    learned from, chosen by hash, none of them held out. Null texts are empty and
    get a score too. Without labels of both classes all scores are equal. A
    column ``score`` that the rows have is replaced; all others stay.
    """
    known = labels.where(~held_out("doc_id", FOLDS, HELD_OUT) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality").limit(training_rows)
    rows = rows.withColumn("text", text_or_empty()).drop("score")
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = rows.select("doc_id", "text").mapInArrow(_described, f"doc_id {kind}, statistics array<double>")
    training = described.join(chosen, "doc_id").orderBy("doc_id", "quality", "statistics").limit(2 * training_rows).toPandas()
    width = statistics(pa.array([""])).shape[1]
    features = np.stack(training["statistics"].to_list()) if len(training) else np.zeros((0, width))
    trees = rows.sparkSession.sparkContext.broadcast(fit(features, training["quality"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [trees.value.score(statistics(texts[at:end])) for at, end in chunks(texts)]
            scores = pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return score_quality(docs, table(spark, base_dir, "labels")).select(
        "doc_id",
        held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
