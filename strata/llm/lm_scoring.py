"""Score whole documents with a recurrent language model learned from the corpus.

The model predicts a symbol for each word: frequent words are symbols of their
own, all others share one by their last two bytes. Within a symbol, words have
their share of the corpus's counts, with room for words not seen. The network
learns the sequence of symbols by one pass over all training documents, in a
few rounds: in each, every task trains on its own documents and the weights are
averaged. Counts of rare words never reach the driver; they are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import held_out, stored, table, text_or_empty
from strata.llm.recurrent import END, SYMBOLS, Network, initial
from strata.llm.words import SPACED, chunks, words

#: Words that are symbols of their own; the first symbol is the end of a text.
OWN = 400
#: Symbols shared by the words with the same ending.
ENDINGS = SYMBOLS - OWN
#: Most frequent words whose counts are sent to the executors; other counts are joined.
SENT = 500_000
#: Shares of the training documents, in 16ths, that the rounds of training take: all together.
ROUNDS = (1, 3, 4, 8)
#: Every seventh document, by its id's checksum, is kept out of training.
FOLDS, HELD_OUT = 7, 2
#: Distinct words that a task counts before it passes them on, and texts that train together.
COUNTED, TOGETHER = 2_000_000, 8_000
#: Rows that carry a network's weights to where they are averaged.
PARTS = 16


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: word hashes, ending symbols, and where each text's words begin."""
    for at, end in chunks(texts):
        found = words(texts[at:end], SPACED)
        # A prime spreads the endings over the symbols.
        yield found.hashes, OWN + found.last_bytes * 7919 % 65521 % ENDINGS, found.first


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs: ``word`` (its hash), ``ending`` (its shared symbol) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            word, ending, n = (np.concatenate(c) for c in zip(*held))
            found, first, inverse = np.unique(word, return_index=True, return_inverse=True)
            return found, ending[first], np.bincount(inverse, n).astype(np.int64)

        def passed_on() -> pa.RecordBatch:
            word, ending, n = merged()
            return pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ending": ending.astype(np.int32), "n": n})

        waiting = 0
        for batch in batches:
            for hashes, endings, _ in _words(batch.column(0)):
                held.append((hashes, endings, np.ones(len(hashes), np.int64)))
                waiting += len(hashes)
                if waiting > 4 * COUNTED:
                    held[:] = [merged()]
                    waiting = len(held[0][0])
                    if waiting > COUNTED:
                        yield passed_on()
                        held.clear()
                        waiting = 0
        if held:
            yield passed_on()

    counted = texts.mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the frequent words, and what the counts of all words say about symbols."""

    def __init__(self, frequent: list[np.ndarray], texts: int, endings: dict[int, tuple[int, int]]):
        word, ending, n = frequent
        own = np.lexsort((word, -n))[: OWN - 1]
        symbol = ending.astype(np.int32)
        symbol[own] = 1 + np.arange(len(own))
        order = np.argsort(word.view(np.uint64))
        self.words, self.symbols, self.counts = word.view(np.uint64)[order], symbol[order], n[order]
        self.texts = texts
        # What is left in a shared symbol once the words with symbols of their own are out.
        self.tokens, self.distinct = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
        for e, (tokens, distinct) in endings.items():
            self.tokens[e], self.distinct[e] = tokens, distinct
        self.total = int(self.tokens.sum()) + texts
        self.kinds = int(self.distinct.sum()) + (texts > 0)
        np.subtract.at(self.tokens, ending[own], n[own])
        np.subtract.at(self.distinct, ending[own], 1)
        self.tokens[symbol[own]], self.tokens[END] = n[own], texts
        # Symbols in order of their counts, so that each class holds similar ones.
        self.place = np.empty(SYMBOLS, np.int32)
        self.place[np.r_[END, 1 + np.argsort(-self.tokens[1:], kind="stable")]] = np.arange(SYMBOLS)
        self.by_place = self.tokens[np.argsort(self.place)]

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol, and its count, 0 where the frequent words do not have it."""
        if not len(self.words):
            return endings, np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.symbols[at], endings), np.where(known, self.counts[at], 0)

    def sequences(self, symbols: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """Each text's symbols as the network knows them, with the end."""
        placed = np.insert(self.place[symbols], first[1:], self.place[END]).astype(np.int32)
        return np.split(placed, (first[1:] + np.arange(1, len(first)))[:-1])


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of counted words; only frequent words and one row for each ending reach the driver."""
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).toArrow()
    rows = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    frequent = [top.column(c).to_numpy().copy() for c in ("word", "ending", "n")]
    return Vocabulary(frequent, texts, {r.ending: (r.n, r.kinds) for r in rows})


def train_network(texts: DataFrame, vocabulary) -> np.ndarray:
    """Weights learned from all texts; ``texts`` has ``text`` and a ``turn`` from 0 to 15 that deals them to the rounds."""
    weights = initial(vocabulary.value.by_place)
    sc, start = texts.sparkSession.sparkContext, 0
    for share in ROUNDS:
        sent = sc.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            network, seen, waiting = Network(sent.value), 0, []
            for batch in batches:
                for hashes, endings, first in _words(batch.column(0)):
                    waiting += vocabulary.value.sequences(vocabulary.value.look_up(hashes, endings)[0], first)
                    seen += len(hashes) + len(first) - 1
                    if len(waiting) >= TOGETHER:
                        network.train(waiting)
                        waiting = []
            network.train(waiting)
            if seen:
                yield _in_parts(network.weights * np.float64(seen), seen)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for part, values, seen in zip(*(c.to_pylist() for c in batch.columns)):
                    total = sums.setdefault(part, [0, 0])
                    total[0], total[1] = total[0] + np.frombuffer(values, np.float64), total[1] + seen
            for part, (values, seen) in sums.items():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "weights": [values.tobytes()], "seen": [seen]})

        schema = "part int, weights binary, seen long"
        turn = texts.where((F.col("turn") >= start) & (F.col("turn") < start + share)).select("text")
        rows = turn.mapInArrow(train, schema).repartition("part").mapInArrow(add, schema).collect()
        if rows:
            ordered = sorted(rows, key=lambda r: r.part)
            weights = np.concatenate([np.frombuffer(r.weights, np.float64) / r.seen for r in ordered]).astype(np.float32)
        start += share
    return weights


def _in_parts(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    pieces = np.array_split(weights, PARTS)
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(range(PARTS), pa.int32()), "weights": [p.tobytes() for p in pieces], "seen": [seen] * PARTS}
    )


def score_texts(rows: DataFrame, training: DataFrame) -> DataFrame:
    """``rows`` without ``text`` but with the log10 probability of each whole text under two models.

    ``rows`` and ``training`` have a column ``text``. ``score`` is the recurrent
    model's, ``base_score`` that of words drawn independently by their counts plus
    one. ``n_tokens`` counts words and the end, ``n_known`` those that occur in
    training, ``train_tokens`` all tokens of training. Null texts are empty: only
    their end is scored. Without any training text all words are unseen. Repeated
    rows each get their scores. Columns of ``rows`` named like a result are replaced.
    """
    training = training.select(text_or_empty().alias("text"), F.pmod(F.xxhash64("text"), F.lit(sum(ROUNDS))).alias("turn"))
    counts = stored(word_counts(training.select("text")), "word-counts")
    sc = rows.sparkSession.sparkContext
    vocabulary = sc.broadcast(learn_vocabulary(counts, training.count()))
    weights = sc.broadcast(train_network(training, vocabulary))
    total, kinds = vocabulary.value.total, vocabulary.value.kinds

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = vocabulary.value, Network(weights.value)
        # What a word of a shared symbol owes for the symbol's other words.
        share = np.where(np.arange(SYMBOLS) >= OWN, np.log10(np.maximum(known.tokens + known.distinct, 0) + 1), 0)
        for batch in batches:
            sequences, columns = [], []
            for hashes, endings, first in _words(batch.column("text")):
                size = len(first) - 1
                symbols, n = known.look_up(hashes, endings)
                owner = np.repeat(np.arange(size), np.diff(first))
                of_text = lambda values: np.bincount(owner, values, size)
                sequences += known.sequences(symbols, first)
                counted, missed = np.log10(n + 1.0), n == 0
                columns.append(
                    (
                        np.diff(first) + 1,
                        of_text(n > 0) + (known.texts > 0),
                        of_text(counted) + np.log10(known.texts + 1.0),
                        of_text(counted * (symbols >= OWN) - share[symbols]),
                        of_text(missed),
                        hashes[missed].view(np.int64),
                    )
                )
            if not columns:
                continue
            # All texts of a batch run side by side, so that a few long ones do not run alone.
            found = network.score(sequences) / np.log(10)
            n_tokens, n_known, base, rest, n_missed, missed = (np.concatenate(c) for c in zip(*columns))
            values = {
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "_known": pa.array(n_known.astype(np.int64)),
                "_base": pa.array(base),
                "_score": pa.array(found + rest),
                "_missed": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_missed)].astype(np.int32)), pa.array(missed)),
            }
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *values.values()], names=[*kept, *values])

    kinds_of = "n_tokens long, _known long, _base double, _score double, _missed array<long>"
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = rows.drop("text", *results, "_known", "_base", "_score", "_missed", "_row")
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(kinds_of).fields])
    scored = kept.columns
    found = rows.select(*scored, text_or_empty().alias("text")).mapInArrow(score, schema)
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = found.select("_row", F.explode("_missed").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    more = rare.join(counts.select("word", "n"), "word").groupBy("_row").agg(
        F.sum("times").alias("_more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("_rare")
    )
    rare_part, everything = F.coalesce("_rare", F.lit(0.0)), float(np.log10(total + kinds + 1))
    return found.join(more, "_row", "left").select(
        *scored,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + rare_part - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("_score") + rare_part).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models' scores of every document; held-out documents teach the models nothing."""
    docs = table(spark, base_dir, "documents").select("doc_id", held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"), "text")
    return score_texts(docs, docs.where(~F.col("held_out")))
