"""Mix sources to target weights by an exact budget of words for each source.

Every source gets a share of the corpus's words by its weight, limited to a
number of epochs over the source; what a limited source leaves is shared again
by weight. Documents stand in hash-random order inside their source. Running
totals of their sizes tell which of them the last, partial epoch reaches.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WORD, running_totals, stored, table, text_or_empty

#: Weights dealt to the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is read at most this many times over.
MOST_EPOCHS = 3


def share_out(sizes: list[int], weights: list[float], most_epochs: int) -> list[float]:
    """Words for each source: the total of ``sizes`` by weight, none above ``most_epochs`` times its size."""
    targets = [0.0] * len(sizes)
    open_ = {i for i, s in enumerate(sizes) if s}
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_epochs * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def mix_sources(
    rows: DataFrame, order: list[str], weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17
) -> DataFrame:
    """``rows`` with ``source_size``, ``target``, ``taken`` and ``copies``.

    ``rows`` has a string column ``source`` (null is a source of its own, the
    last one) and a long column ``size`` without nulls. ``taken`` counts the
    words that the mix takes of a row over all epochs; the taken words of a
    source add up to its target, rounded. ``copies`` is the same decision in
    whole rows: the row on the edge of the budget counts if most of it is
    inside. ``order`` names the columns that tell rows apart; the order is
    random by their hash, the same in every run. Rows of size 0 take no words;
    they come along once for each full epoch. An empty table gives no rows.
    Columns of ``rows`` named like one of the four results are replaced.
    """
    rows = rows.drop("source_size", "target", "taken", "copies")
    spark = rows.sparkSession
    # One row for each source, whose weights are set by hand.
    sizes = {r.source: r.total for r in rows.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    dealt = [w for w, _ in zip(cycle(weights), names)]
    targets = share_out([sizes[s] for s in names], dealt, most_epochs)
    plan = spark.createDataFrame(
        [(s, i, sizes[s], t, round(t)) for i, (s, t) in enumerate(zip(names, targets))],
        "_source string, _number int, source_size long, target double, _budget long",
    )
    plan = stored(plan.coalesce(1), "mixing-plan")
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *order))
    keyed = keyed.join(plan, keyed["source"].eqNullSafe(plan["_source"])).drop("_source")
    placed = running_totals(keyed, "_number", ["_key", *order], "size", "_at")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("_budget") / F.col("source_size"))).otherwise(1)
    rest = F.col("_budget") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_at")))
    return (
        placed.withColumn("taken", (whole * F.col("size") + part).cast("long"))
        .withColumn("copies", (whole + (2 * part > F.col("size")).cast("int")).cast("int"))
        .drop("_key", "_number", "_budget", "_at")
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document; a null text has none."""
    docs = table(spark, base_dir, "documents").select(
        "doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    )
    return mix_sources(docs, ["doc_id"]).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
