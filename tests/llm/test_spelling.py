"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import spelling
from strata.llm.spelling import group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None], letters: int, least: int, factor: int) -> dict[str, tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    first = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f for w, f in first.items() if f and words[f] >= factor * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


def found(docs, **settings) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs, **settings).collect()}


def made_up_texts() -> list[str | None]:
    """Words made up for this test, with slips in some of their occurrences, ties and a chain of forms."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abÀéÿß", k=dice.randint(4, 9))) for _ in range(40)]
    texts = []
    for _ in range(400):
        word = dice.choice(words[: dice.randint(1, 40)])
        at = dice.randrange(len(word))
        if not dice.randrange(6):
            word = word[:at] + dice.choice(["", "a", "b" + word[at]]) + word[at + 1 :]
        texts.append(f"{word.upper() if word.isascii() else word}, 12{word}")
    chain = ["lantern"] * 40 + ["lanterns"] * 4 + ["lanternse"] + ["Straße-łlanterx"]
    return [*texts, " ".join(chain), None, "", " \n", "x" * 70_000, "y" + "x" * 69_999, "Ünïcode Ünïcodé"]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    for letters, least, factor in ((4, 1, 3), (7, 2, 10)):
        assert found(docs, letters=letters, least=least, factor=factor) == expected(texts, letters, least, factor)
    whole = expected(texts, 4, 1, 3)
    assert whole["lanternse"][1] == "lantern" and whole["lanternse"][0] == "lanterns"
    # Crowded groups are compared block by block, with the same result.
    monkeypatch.setattr(spelling, "BLOCK", 24)
    monkeypatch.setattr(spelling, "COUNTED", 1000)
    assert found(docs, letters=4, least=1, factor=3) == whole


def test_variants_of_nothing(spark):
    docs = spark.createDataFrame([(None,), ("short words only",)], "text string")
    assert found(docs) == {} and found(docs.limit(0)) == {}
    assert found(docs.select(F.lit("counting counting").alias("text"))) == {"counting": (None, "counting", 4, 0, None)}
