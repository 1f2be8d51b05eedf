"""Count tokens of whole texts without moving any text or word between tasks.

The tokenizer drops white space, so the pieces between blanks and line feeds
are encoded independently of each other. Two tiers hold their lengths: a
compact table of the corpus's frequent pieces, broadcast once, and a cache in
each worker that takes what the table misses. Only pieces that neither holds
are encoded, each with the tokenizer itself, so counts are exactly its own.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import table, text_or_empty

#: Pieces in the broadcast table, a few hundred kB.
FREQUENT = 20_000
#: Most frequent pieces that each task names as candidates for it.
NAMED_BY_TASK = 2_000
#: Distinct pieces that a task counts, and a worker's cache holds, before it starts anew.
HELD = 500_000


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded independently; some may be empty."""
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> Tokenizer:
    return Tokenizer.from_str(model)


class Lengths(dict):
    """Token counts by piece; what is missing is encoded on first use."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self[piece] = n
        return n

    def trim(self) -> None:
        """Back to the frequent pieces once the cache is full."""
        if len(self) > HELD + len(self.frequent):
            self.clear()
            self.update(self.frequent)


@lru_cache(maxsize=1)
def _lengths(model: str, frequent: tuple[tuple[str, int], ...]) -> Lengths:
    """One cache for each worker, kept over its tasks."""
    return Lengths(_tokenizer(model), dict(frequent))


def _name_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's most frequent pieces with their counts."""
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(pieces(text))
        if len(seen) > HELD:
            seen = Counter(dict(seen.most_common(HELD // 4)))
    top = seen.most_common(NAMED_BY_TASK)
    yield pa.RecordBatch.from_pydict(
        {"piece": pa.array([p for p, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
    )


def frequent_pieces(texts: DataFrame) -> list[str]:
    """The most frequent pieces of one text column, from every task's own most frequent ones."""
    named = texts.mapInArrow(_name_frequent, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in named.orderBy(F.desc("n"), "piece").limit(FREQUENT).collect()]


def count_tokens(rows: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``rows`` with ``n_tokens`` in place of the column ``text``: the tokens of the whole text.

    ``tokenizer_file`` is a tokenizer's JSON file on the machine that runs the
    driver program; it must drop white space. No begin, end or padding tokens
    are added and nothing is truncated. Null and empty texts have 0 tokens. A
    column ``n_tokens`` that the rows have already is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    tokenizer = _tokenizer(model)
    rows = rows.withColumn(text, text_or_empty(text)).drop("n_tokens")
    frequent = tuple((p, len(tokenizer.encode(p, add_special_tokens=False).ids)) for p in frequent_pieces(rows.select(text)))
    sent = rows.sparkSession.sparkContext.broadcast((model, frequent))
    at = rows.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(*sent.value)
        for batch in batches:
            counts = []
            for value in batch.column(at).to_pylist():
                counts.append(sum(map(lengths.__getitem__, pieces(value))))
                lengths.trim()
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(counts, pa.int64())],
                names=[*(batch.schema.names[i] for i in kept), "n_tokens"],
            )

    return rows.mapInArrow(count, rows.drop(text).withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_tokens(spark: SparkSession, base_dir: str, limit: int = 2048, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, and whether it has more than ``limit`` tokens.

    The tokenizer defaults to the word-level BPE file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, base_dir, "documents").select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    return count_tokens(docs, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > limit)
