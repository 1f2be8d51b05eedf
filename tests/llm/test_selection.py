"""Rules with an isolation forest, and importance resampling, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm import isolation
from strata.llm.resampling import resample
from strata.llm.rules import judge

#: Odd texts made up for these tests.
ODD = [None, "", " \n\t\n", "one", "same line\nsame line\n\nsame line ", "é ü|x *#\r\n" * 9, "a b c d e f g h " * 3, "long " * 40_000, "x" * 50_000]


def prose(dice: random.Random, words: int) -> str:
    return " ".join("".join(dice.choices("etaoinshrdlu", k=dice.randint(2, 8))) + "." * (not dice.randrange(9)) for _ in range(words))


def rule_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rules_count_and_reject_what_is_unlike_good_documents(spark):
    dice = random.Random(3)
    good = [prose(dice, dice.randint(30, 300)) for _ in range(300)]
    bad = [" ".join(w + dice.choice("&$#") * 3 for w in prose(dice, dice.randint(30, 200)).split()) for _ in range(60)]
    texts = [*good, *bad, *ODD, *ODD]
    docs = spark.createDataFrame([(i, t, "taken", 0) for i, t in enumerate(texts)], "doc_id long, text string, kept string, path int")
    labels = [(i, int(i < 300), "x") for i in range(0, 360, 2)] + [(1, None, "x"), (999, 1, "x")]
    found = {r.doc_id: r for r in judge(docs, spark.createDataFrame(labels, "doc_id long, quality int, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, counts = found[i], rule_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, i
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)
    # Of the documents without a label, which the forest has never seen:
    assert sum(found[i].kept for i in range(1, 300, 2)) >= 142
    assert sum(found[i].kept for i in range(301, 360, 2)) == 0


def test_base_rules_decide_alone_without_labels(spark):
    docs = spark.createDataFrame([(1, prose(random.Random(1), 50)), (2, "few words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        assert {r.doc_id: r.kept for r in judge(docs, known).collect()} == {1: True, 2: False}
    assert judge(docs.limit(0), labels).collect() == []


def test_unusual_rows_take_few_splits():
    dice = np.random.default_rng(0)
    forest = isolation.fit(dice.normal(size=(1000, 3)))
    usual, outside = forest.path_lengths(np.zeros((1, 3)))[0], forest.path_lengths(np.array([[9.0, -9.0, 9.0]]))[0]
    assert outside < 1 < usual
    assert isolation.fit(np.zeros((0, 3))).path_lengths(np.zeros((2, 3))).tolist() == [0, 0]


def drawn(docs: list[tuple], target: list[str], percent: int) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    own = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    most, least = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gains = [math.floor(1000 * math.log((t[b] + 1) * most / ((s[b] + 1) * least))) for b in range(10_000)]
    rows = []
    for i, words, found in own:
        weight = sum(gains[b] for b in found)
        chance = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


def test_draw_follows_the_target(spark):
    dice = random.Random(8)
    target = [prose(dice, 60) for _ in range(5)] + ["", "Unseen WORDS, " + "w" * 300]
    texts = [*ODD, *(prose(dice, dice.randint(5, 80)) for _ in range(150)), *(t + " " + prose(dice, 9) for t in target), "Ab ÀB é1 " * 30]
    docs = [*enumerate(texts), (None, "no id")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("taken")).withColumn("_one", F.lit(0))
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(rows, goal, percent=20)
    assert {tuple(r) for r in found.collect()} == drawn(docs, target, 20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in resample(rows, goal.limit(0), percent=20).collect()} == drawn(docs, [], 20)
    assert resample(rows.limit(0), goal).collect() == []
