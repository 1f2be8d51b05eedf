"""Draw the documents most like a target collection, by importance weights over hashed word sequences.

Every sequence of one to three words is a feature, dealt to buckets by the CRC-32
of its text. The two collections' totals in each bucket give its gain, and a
document's weight is the sum over its features.

No sequence is written out to be hashed. Most words are of a small, frequent
vocabulary: their checksums are broadcast once, and so are those of all pairs of
the most frequent ones, which give the pairs' buckets. Other words are hashed
where they occur. The checksum of any other sequence follows from those of its
parts, since CRC-32 is linear: that of A followed by B is that of A, moved on by
the length of B, xor that of B.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import running_totals, stored, table, text_or_empty
from strata.llm.words import ALPHANUMERIC, LOWER, Words, chunks, text_bytes, word_spans

BUCKETS = 10_000
#: Words of a feature at most.
LONGEST = 3
#: Words whose checksums are broadcast, and those of them whose pairs' checksums are too.
FREQUENT, PAIRED = 20_000, 1_000
#: Most frequent words that each task names as candidates, and distinct words that it counts before it drops rare ones.
NAMED_BY_TASK, HELD = 2_000, 200_000


def _moving_tables() -> np.ndarray:
    """What 2**k zero bytes make of each byte of a checksum, for every k up to 31, as [k, byte's place, byte]."""
    one = [[zlib.crc32(b"\0", value << 8 * place) ^ zlib.crc32(b"\0") for value in range(256)] for place in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 32:
        tables.append(_moved_by(tables[-1], tables[-1]))
    return np.stack(tables)


def _moved_by(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0, sums & 255] ^ table[1, sums >> 8 & 255] ^ table[2, sums >> 16 & 255] ^ table[3, sums >> 24]


_MOVE = _moving_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts made of two parts, from the parts' own and the second part's length in bytes."""
    moved = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        which = np.flatnonzero(length >> k & 1)
        moved[which] = _moved_by(_MOVE[k], moved[which])
    return moved ^ second


def coded_words(texts: pa.Array) -> tuple[list[bytes], Words]:
    """The distinct words of some texts in lower case, and each text's words as positions among them."""
    data, starts = text_bytes(texts)
    begin, end = word_spans(data, starts, ALPHANUMERIC)
    letters = LOWER[data[ALPHANUMERIC[data]]].astype(np.uint8)
    ends = np.r_[0, np.cumsum(end - begin)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.dictionary.to_pylist(), Words(coded.indices.to_numpy().astype(np.int64), np.searchsorted(begin, starts))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with their rank and CRC-32, and the CRC-32 of all pairs of the first of them."""

    words: dict[bytes, tuple[int, int]]
    pairs: np.ndarray

    @classmethod
    def of(cls, frequent: list[bytes]) -> Vocabulary:
        sums = np.array([zlib.crc32(w) for w in frequent], np.uint32)
        spaced = np.array([zlib.crc32(b" " + w) for w in frequent[:PAIRED]], np.uint32)
        size, lengths = len(spaced), np.array([len(w) + 1 for w in frequent[:PAIRED]], np.int64)
        pairs = joined_crc(np.repeat(sums[:size], size), np.tile(spaced, size), np.tile(lengths, size))
        return cls({w: (i, int(s)) for i, (w, s) in enumerate(zip(frequent, sums))}, pairs.reshape(size, size))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all features of some texts, the text of each, and how many words each text has."""
        distinct, found = coded_words(texts)
        known = [self.words.get(w) or (FREQUENT, zlib.crc32(w)) for w in distinct]
        rank, alone = (np.array([k[i] for k in known], np.int64)[found.hashes] for i in (0, 1))
        alone = alone.astype(np.uint32)
        length = np.array([len(w) + 1 for w in distinct], np.int64)[found.hashes]
        spaced = joined_crc(np.full(len(alone), zlib.crc32(b" "), np.uint32), alone, length - 1)
        of_word = np.repeat(np.arange(len(texts)), found.counts)

        buckets, owners, sums = [alone % BUCKETS], [of_word], alone
        for n in range(2, LONGEST + 1):
            size = max(0, len(alone) - n + 1)
            before, sums = sums, np.empty(size, np.uint32)
            paired = (np.maximum(rank[:size], rank[1:]) < len(self.pairs)) if n == 2 else np.zeros(size, bool)
            sums[paired] = self.pairs[rank[:size][paired], rank[n - 1 :][paired]]
            rest = np.flatnonzero(~paired)
            sums[rest] = joined_crc(before[rest], spaced[rest + n - 1], length[rest + n - 1])
            inside = np.flatnonzero(found.room(n))
            buckets.append(sums[inside] % BUCKETS)
            owners.append(of_word[inside])
        return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), found.counts


def _name_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's most frequent words with their counts."""
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for at, end in chunks(batch.column(0)):
            distinct, found = coded_words(batch.column(0)[at:end])
            seen.update(dict(zip(distinct, np.bincount(found.hashes, minlength=len(distinct)).tolist())))
            if len(seen) > HELD:
                seen = Counter(dict(seen.most_common(HELD // 4)))
    top = seen.most_common(NAMED_BY_TASK)
    yield pa.RecordBatch.from_pydict(
        {"word": pa.array([w for w, _ in top], pa.binary()), "n": pa.array([n for _, n in top], pa.int64())}
    )


def frequent_vocabulary(texts: DataFrame) -> Vocabulary:
    """The most frequent words of one text column, from every task's own most frequent ones.

    Which words it holds changes how fast features are hashed, never the result.
    """
    named = texts.mapInArrow(_name_frequent, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Vocabulary.of([bytes(r.word) for r in named.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()])


def bucket_totals(texts: DataFrame, vocabulary) -> np.ndarray:
    """How many features of all texts each bucket holds. ``vocabulary`` is a broadcast one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at, end in chunks(batch.column(0)):
                totals += np.bincount(vocabulary.value.features(batch.column(0)[at:end])[0], minlength=BUCKETS)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": totals[filled]})

    totals = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, one added to all counts."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(texts: DataFrame, vocabulary, gains: np.ndarray) -> DataFrame:
    """``texts`` with ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, in place of ``text``."""
    at = texts.columns.index("text")
    sent = texts.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in chunks(batch.column(at)):
                part = batch.slice(first, end - first)
                bucket, owner, words = vocabulary.value.features(part.column(at))
                # Sums of whole numbers stay exact in doubles.
                weights = np.bincount(owner, sent.value[bucket], minlength=part.num_rows).astype(np.int64)
                found = [words, np.bincount(owner, minlength=part.num_rows), weights]
                columns = [c for i, c in enumerate(part.columns) if i != at]
                names = [c for i, c in enumerate(part.schema.names) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(f, pa.int64()) for f in found)], names=[*names, "n_words", "n_features", "weight"]
                )

    added = (F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight"))
    return texts.mapInArrow(add_up, texts.drop("text").select("*", *added).schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, those like ``target`` more likely.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. Words are runs of ASCII letters, digits and all characters beyond
    ASCII, with A-Z in lower case. One row per document: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``. The score adds to the weight a noise that
    the seed and the id fix, so that the highest scores are a random draw by
    weight. Ranks go from 1 on; of equal scores the smaller id comes first.
    Documents that are not drawn, or have fewer than ``least_words`` words, have
    no rank.

    Null texts have no words and weight 0, a null id draws its noise as an empty
    one, repeated rows take part one by one, and an empty table gives no rows. An
    empty target favours documents with rare features.
    """
    docs, target = docs.select("doc_id", text_or_empty().alias("text")), target.select(text_or_empty().alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(frequent_vocabulary(docs.select("text")))
    gains = bucket_gains(bucket_totals(docs.select("text"), vocabulary), bucket_totals(target, vocabulary))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 2.0**32)))
    weighed = stored(weigh(docs, vocabulary, gains).withColumn("score", F.col("weight") + noise), "weights")

    able = F.col("n_words") >= least_words
    n_drawn = percent * weighed.where(able).count() // 100
    rows = weighed.where(able).select("*", (-F.col("score")).alias("_order"), F.lit(0).alias("_all"), F.lit(1).cast("long").alias("_one"))
    ranked = running_totals(rows, "_all", ["_order", "doc_id"], "_one", "_ahead").withColumn("rank", F.col("_ahead") + 1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(weighed.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark's texts."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
