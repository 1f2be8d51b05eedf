"""Reject documents by plain rules on their text, and those whose rule statistics are unlike those of good ones.

An isolation forest parts the statistics of documents known to be good by random
splits. Ordinary documents lie among many of them and take many splits to be
alone; unusual ones take few. How few are too few is read off all labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import isolation
from strata.llm.common import stored, table, text_or_empty
from strata.llm.words import SPACED, ByteRanges, Words, byte_set, chunks, mixed, text_bytes, word_spans

#: Words in the windows whose repeats are counted.
WINDOW = 8
SYMBOLS, MARKS = (np.isin(np.arange(256), list(members)) for members in (b"#*$%&|<>", b".,;:!?"))
CAPITALS, DIGITS = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
IN_LINE = ~byte_set((0x0A, 0x0A))
#: Bytes that begin a character.
CHARACTER = ~byte_set((0x80, 0xBF))


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its owner has it more than once, and whether its owner has it earlier."""
    order = np.lexsort((values, owner))
    same = (values[order[1:]] == values[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again, earlier = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | earlier, earlier


@dataclass(frozen=True)
class Rules:
    """What the rules count in each of some texts. A word is a run without ASCII white space."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_distinct: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_marks: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Rules:
        data, starts = text_bytes(texts)
        ranges = ByteRanges(data)

        def in_texts(found: np.ndarray, at: np.ndarray = starts) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(found)][at])

        begin, end = word_spans(data, starts, SPACED)
        words = Words(mixed(ranges.hashes(begin, end)), np.searchsorted(begin, starts))
        of_word = np.repeat(np.arange(len(texts)), words.counts)
        windows = np.flatnonzero(words.room(WINDOW))
        again, _ = _repeated(words.grams(WINDOW)[windows], of_word[windows])
        covering = np.bincount(windows[again], minlength=len(begin) + WINDOW)
        covering = np.cumsum(covering - np.r_[np.zeros(WINDOW, int), covering[:-WINDOW]])[: len(begin)]
        line, line_end = word_spans(data, starts, IN_LINE)
        full = np.r_[0, np.cumsum(SPACED[data])]
        full = full[line_end] > full[line]
        line, line_end = line[full], line_end[full]
        first_line = np.searchsorted(line, starts)
        _, earlier = _repeated(mixed(ranges.hashes(line, line_end)), np.repeat(np.arange(len(texts)), np.diff(first_line)))
        _, known = _repeated(words.hashes, of_word)
        return cls(
            n_words=words.counts,
            word_chars=in_texts(SPACED[data] & CHARACTER[data]),
            n_symbols=in_texts(SYMBOLS[data]),
            n_dup_lines=in_texts(earlier, first_line),
            n_repeat_words=in_texts(covering > 0, words.first),
            n_lines=np.diff(first_line),
            n_distinct=in_texts(~known, words.first),
            n_capitals=in_texts(CAPITALS[data]),
            n_digits=in_texts(DIGITS[data]),
            n_marks=in_texts(MARKS[data]),
        )

    def statistics(self) -> np.ndarray:
        """One row for each text: length, word length, and shares of what the rules count."""
        words, lines, chars = (np.maximum(n, 1) for n in (self.n_words, self.n_lines, self.word_chars))
        return np.column_stack(
            [
                np.log1p(self.n_words),
                self.word_chars / words,
                self.n_symbols / words,
                self.n_dup_lines / lines,
                self.n_repeat_words / words,
                np.log(words / lines),
                self.n_distinct / words**0.8,
                self.n_capitals / chars,
                self.n_digits / chars,
                self.n_marks / words,
            ]
        )


#: Good documents that the forest is fitted on, about.
SAMPLE = 20_000
#: Path lengths are counted in steps of this size to find the limit.
STEP = 0.05
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _described(rows: DataFrame) -> DataFrame:
    """``rows`` with the numbers in ``COUNTS`` and the array ``statistics`` in place of the column ``text``."""
    at = rows.columns.index("text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in chunks(batch.column(at)):
                part = batch.slice(first, end - first)
                rules = Rules.of(part.column(at))
                found = {c: pa.array(getattr(rules, c).astype(np.int64)) for c in COUNTS}
                found["statistics"] = pa.array(list(rules.statistics()), pa.list_(pa.float64()))
                columns = [c for i, c in enumerate(part.columns) if i != at]
                names = [c for i, c in enumerate(part.schema.names) if i != at]
                yield pa.RecordBatch.from_arrays([*columns, *found.values()], names=[*names, *found])

    added = [*(F.lit(0).cast("long").alias(c) for c in COUNTS), F.array().cast("array<double>").alias("statistics")]
    return rows.mapInArrow(describe, rows.drop("text").select("*", *added).schema)


def _with_paths(described: DataFrame, forest: isolation.Forest) -> DataFrame:
    """``described`` with the mean path length of its ``statistics`` in their place, as ``path``."""
    sent = described.sparkSession.sparkContext.broadcast(forest)
    at = described.columns.index("statistics")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(at).flatten().to_numpy()
            paths = sent.value.path_lengths(values.reshape(batch.num_rows, -1) if len(values) else np.zeros((0, 1)))
            yield batch.set_column(at, "path", pa.array(paths, pa.float64()))

    named = [F.lit(0.0).alias("path") if c == "statistics" else F.col(f"`{c}`") for c in described.columns]
    return described.mapInArrow(measure, described.select(named).schema)


def shortest_path(known: DataFrame) -> float:
    """The path length below which documents are rejected, from ``path`` and ``quality`` of labelled ones.

    It is the limit that rejects the largest share of bad documents less the
    share of good ones that it costs; 0, which rejects none, where no limit
    gains anything.
    """
    steps = known.groupBy(F.floor(F.col("path") / STEP).alias("step")).agg(
        F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")
    )
    counted = np.array(sorted(map(tuple, steps.collect())), float).reshape(-1, 3)
    if not counted[:, 1:].sum(0).all():
        return 0.0
    gained = (counted[:, 1:].cumsum(0) / counted[:, 1:].sum(0)) @ [1, -1]
    best = int(gained.argmax())
    return float((counted[best, 0] + 1) * STEP) if gained[best] > 0 else 0.0


def judge(rows: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated: int = 30, seed: int = 7) -> DataFrame:
    """What the rules count in each text, and whether the document is kept.

    ``rows`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad, else unknown). The result has ``rows``' columns but for ``text``, and
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that the text has earlier), ``n_repeat_words``
    (words in windows of eight that the text has again), ``base_failed`` (fewer than
    ``least_words`` words, or over ``most_repeated`` percent repeated) and ``kept``.
    Columns of these names that ``rows`` has are replaced.

    Kept are documents that pass the base rules and have statistics that are not
    unlike those of good documents. The forest is fitted on about ``SAMPLE`` good
    documents, chosen by hash; the limit comes from all labelled ones that pass
    the base rules. Without labels of both kinds the base rules decide alone.
    Null texts count as empty ones, which fail; repeated rows are judged alike,
    and an empty table gives no rows.
    """
    rows = rows.withColumn("text", text_or_empty()).drop(*COUNTS, "base_failed", "kept", "statistics", "path")
    short, repeats = F.col("n_words") < least_words, 100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    described = stored(_described(rows).withColumn("base_failed", short | repeats), "rule-statistics")

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = stored(described.select("doc_id", "base_failed", "statistics").join(known, "doc_id"), "labelled-statistics")
    good = known.where("quality = 1")
    share = min(1.0, SAMPLE / max(1, good.count()))
    chosen = good.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**31)) < share * 2**31)
    sample = np.array(sorted(r.statistics for r in chosen.select("statistics").collect()))
    forest = isolation.fit(sample.reshape(len(sample), -1) if len(sample) else np.zeros((0, 1)), seed=seed)

    limit = shortest_path(_with_paths(known.where("NOT base_failed"), forest))
    return _with_paths(described, forest).withColumn("kept", ~F.col("base_failed") & (F.col("path") >= limit)).drop("path")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge(table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "labels"))
