"""Decontamination, near copies and repeated strings against brute force."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from strata.llm import repeats
from strata.llm.decontamination import find_passages
from strata.llm.similarity import group_similar
from strata.session import checkpoint_root

FOLD = {c: c + 32 for c in range(65, 91)}


def test_passages_are_found_as_by_comparing_all_windows(spark):
    rng = random.Random(1)
    vocabulary = ["One", "two", "drei", "quatre", "été", "six7"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([3, 9, 10, 11, 40, 40])]
    items += [(None, "null id item words"), ("e", ""), ("n", None), ("4", items[4][1])]
    docs = [" ".join(rng.choices(vocabulary, k=n)) for n in (0, 2, 30, 400)]
    docs += [f"clean {items[4][1][5:150].upper()}! end", items[2][1].replace(" ", "--"), None, "a null id item words b"]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(FOLD))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, found int")
    table = spark.createDataFrame(items, "item_id string, text string")
    for pass_bytes in (1 << 20, 100):
        for r in find_passages(rows, table, pass_bytes).collect():
            words, hit, ids = split(docs[r.doc_id]), set(), set()
            for item, text in items:
                own = split(text)
                n = min(10, len(own))
                windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) in windows:
                        hit.update(range(k, k + n))
                        ids.add(item)
            assert r.found.n_words == len(words)
            assert {w for a, b in r.found.hit_spans for w in range(a, b)} == hit
            assert r.found.hit_items == sorted(ids - {None})
    assert find_passages(rows.limit(0), table).collect() == [] and find_passages(rows, table.limit(0)).count() == len(docs)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    rng = random.Random(n)
    texts = [None, "", "one", "one", "one two", "ONE two"]
    for _ in range(6):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in group_similar(rows, n, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert group_similar(rows.limit(0), n, percent).collect() == []


def test_texts_that_were_compared_leave_the_scratch_folder(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(20):
        base = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
        texts += [" ".join(base), " ".join([*base, "end"])]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    scratch = Path(urlparse(checkpoint_root(spark)).path)
    before = set(scratch.rglob("*.parquet"))
    assert {r.id: r.component_id for r in group_similar(rows, 3, 90).collect()} == {i: i - i % 2 for i in range(40)}
    assert sum(f.stat().st_size for f in set(scratch.rglob("*.parquet")) - before if f.is_file()) < sum(map(len, texts)) / 2


def test_far_copies_of_one_text_and_texts_sharing_a_passage_are_told_apart(spark):
    """Copies differ by up to twice their distance from the text they were made of; the passage alone links nothing."""
    rng = random.Random(8)
    base, passage = ([f"{kind}{rng.randrange(10**6)}" for _ in range(120)] for kind in "bp")
    copies = []
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(5, 115, 5), rng.randrange(1, 3)):
            copy[at] = f"c{rng.randrange(10**6)}"
        copies.append(copy)
    others = [passage + [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 90))] for _ in range(40)]
    texts = [" ".join(t) for t in [base, *copies, *others]]
    sets = [{t[k : k + 5] for k in range(len(t) - 4)} for t in (tuple(text.split()) for text in texts)]
    near = lambda x, y: 100 * len(x & y) >= 80 * len(x | y)
    assert all(near(sets[0], s) for s in sets[1:61]) and not all(near(sets[1], s) for s in sets[2:61])
    assert not any(near(x, y) for k, x in enumerate(sets[61:]) for y in sets[61 + k + 1 :])
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.component_id for r in group_similar(rows).collect()}
    assert found == {i: 0 if i < 61 else i for i in range(len(texts))}


def test_repeated_strings_are_cut_to_the_byte(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage, short = letters(700), letters(330)
    texts = [letters(900) + passage[:k] + letters(50) for k in (380, 399, 420, 700)]
    texts += [letters(k) + short + letters(300) for k in (0, 10, 400)]
    texts += [passage[100:] + letters(90) + passage[150:640], letters(2000), "z" * 1500, "", "twin" * 120, "twin" * 120, letters(399)]
    data = [t.encode() for t in texts]
    counts = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc long, text string")
    found = {r.doc: r for r in repeats.cut_repeats(rows.repartition(3)).collect()}
    for i, d in enumerate(data):
        gone = {b for k in range(len(d) - 399) if counts[d[k : k + 400]] > 1 for b in range(k, k + 400)}
        assert bytes(b for k, b in enumerate(d) if k not in gone) == (bytes(found[i].kept) if i in found else d), i
        assert {b for start, end in (found[i].removed if i in found else []) for b in range(start, end)} == gone
    assert repeats.cut_repeats(rows.limit(0)).collect() == []
