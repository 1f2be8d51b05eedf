"""Token counts, source mixing and sharding against plain Python."""

import os
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.mixing import mix_sources, share_out
from strata.llm.sharding import even_cuts, shard_rows, smallest_capacity
from strata.llm.token_counts import count_tokens

TEXTS = [None, "", " \n ", "Hello world, it's fine", "a<|endoftext|>b", "é è x\x1cy\r\nΑΣ", "long " * 5000, "x" * 3000, "same", "same"]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_tokens", F.lit("taken"))
    found = {r.doc_id: r.n_tokens for r in count_tokens(rows, path).collect()}
    assert found == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert count_tokens(rows.limit(0), path).collect() == []


def test_shares_stop_at_the_most_epochs():
    assert share_out([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    targets = share_out([10, 1000, 0, 500], [5, 2, 1, 5], 3)
    assert targets[0] == 30 and targets[2] == 0 and sum(targets) == pytest.approx(1510)
    assert targets[3] / targets[1] == pytest.approx(2.5)


def test_mix_takes_each_budget_exactly(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, (i * 37) % 11) for i in range(200)] + [(5, "c", 4)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(docs, ["doc_id"]).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
        assert own[0].source_size == sum(r.size for r in own)
        assert all(r.taken <= 3 * r.size and abs(r.copies * r.size - r.taken) <= r.size for r in own)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5), ["doc_id"]).collect()))
    assert mix_sources(docs.limit(0), ["doc_id"]).collect() == []
    clashing = docs.withColumns({c: F.lit("old") for c in ("source_size", "target", "taken", "copies")})
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(clashing, ["doc_id"]).collect()))


def test_capacity_is_the_smallest_of_all_cuts():
    sizes = [7, 2, 9, 4, 4, 1, 12, 3]
    cuts = [[0, *c, len(sizes)] for c in combinations(range(len(sizes) + 1), 2)]
    best = min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:])) for c in cuts)
    assert smallest_capacity(sizes, 3) == best
    found = [0, *even_cuts(sizes, 3, best), len(sizes)]
    assert max(sum(sizes[a:b]) for a, b in zip(found, found[1:])) <= best


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [f"text {i} " * (i % 9) for i in range(300)] + ["copy"] * 90 + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("_group"))
    found = shard_rows(sized, 4, ["doc_id"]).collect()
    totals = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert len(found) == len(texts) and max(totals) - min(totals) < 3 * max(r.size for r in found) + 450
    for shard in range(4):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    homes = {}
    for r in found:
        homes.setdefault(zlib.crc32((r.text or "").encode()), set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert shard_rows(sized.limit(0), 4, ["doc_id"]).collect() == []


def test_one_group_larger_than_a_shard_leaves_no_shard_empty(spark):
    rows = [(i, 1000, 5) for i in range(50)] + [(100 + i, 10, i * 2**40) for i in range(1, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, _group long")
    assert {r.shard for r in shard_rows(docs, 4, ["doc_id"]).collect()} == {0, 1, 2, 3}
