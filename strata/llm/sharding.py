"""Cut a corpus into shards of near equal size without separating equal texts.

Groups of equal texts are atoms, ordered by the hash of their text. The cuts
are a minimax contiguous partition of that order: the smallest capacity for
which a greedy fill needs no more than the wanted number of shards. Only sums
over ranges of the hash reach the driver. Ranges in which a cut can fall are
looked at again in finer steps until each atom there is one group, so the
capacity is exact although no list of all groups is ever collected.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import running_totals, stored, table, text_or_empty

#: Bits of the group hash that each closer look adds.
STEP = 16


@dataclass(frozen=True)
class Atom:
    """A range of the group hash that shares all bits above ``shift``."""

    prefix: int
    shift: int
    size: int
    largest: int
    groups: int

    @property
    def start(self) -> int:
        return self.prefix << self.shift


def fill(ends: list[int], start: int, capacity: int) -> int:
    """The furthest end that one shard can reach from ``start``; ``ends`` are the running sizes."""
    at = bisect_right(ends, start + capacity) - 1
    return max(start, ends[at]) if at >= 0 else start


def feasible(ends: list[int], shards: int, capacity: int) -> bool:
    """Whether a greedy fill puts every atom into at most ``shards`` shards."""
    at = 0
    for _ in range(shards):
        at = fill(ends, at, capacity)
    return at == ends[-1]


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Binary search for the smallest shard capacity that works."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(ends, shards, middle) else (middle + 1, high)
    return low


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Atom numbers at which shards 1 and later begin, each shard within ``capacity``.

    A shard ends where it comes closest to an equal part of what is left, as
    long as the rest still fits; one large group therefore leaves no shard empty
    that others could fill.
    """
    ends = list(accumulate(sizes))
    back = list(accumulate(reversed(sizes)))
    latest = [0]
    for _ in range(shards):
        latest.append(fill(back, latest[-1], capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        ideal = at + (ends[-1] - at) / left
        k = bisect_left(ends, ideal)
        near = min((e for e in ends[max(0, k - 1) : k + 1] if e >= at), key=lambda e: abs(e - ideal), default=at)
        at = min(max(near, ends[-1] - latest[left - 1]), fill(ends, at, capacity))
        cuts.append(bisect_right(ends, at))
    return cuts


def _look(groups: DataFrame, shift: int, within: list[int] | None = None) -> list[Atom]:
    """Sums of the groups by hash range; ``within`` names the ranges one step coarser to look into."""
    if within is not None:
        groups = groups.where(F.shiftright("_group", shift + STEP).isin(within))
    found = groups.groupBy(F.shiftright("_group", shift).alias("prefix")).agg(
        F.sum("size").alias("size"), F.max("size").alias("largest"), F.count("*").alias("groups")
    )
    return [Atom(r.prefix, shift, r.size, r.largest, r.groups) for r in found.collect()]


def _open(atoms: list[Atom], shards: int) -> set[Atom]:
    """Atoms of several groups in which a cut of the best partition can fall, or that are large themselves."""
    total = sum(a.size for a in atoms)
    large = {a for a in atoms if a.groups > 1 and a.size * shards * 256 > total and a.shift}
    if large and any(a.shift == 64 - STEP for a in large) and len(large) < len(atoms):
        return large
    ends = list(accumulate(a.size for a in atoms))
    low = max(max(a.largest for a in atoms), -(-total // shards))
    high = smallest_capacity([a.size for a in atoms], shards)
    found, first, last = set(large), 0, 0
    for _ in range(shards - 1):
        first, last = fill(ends, first, low), min(last + high, total)
        span = atoms[bisect_right(ends, first) : bisect_left(ends, last) + 1]
        found |= {a for a in span if a.groups > 1 and a.shift}
    return found


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The group hashes at which shards 1 and later begin, for groups of columns ``_group`` and ``size``."""
    atoms = sorted(_look(groups, 64 - STEP), key=lambda a: a.start)
    while atoms and (open_ := _open(atoms, shards)):
        shift = max(a.shift for a in open_)
        split = {a for a in open_ if a.shift == shift}
        finer = _look(groups, shift - STEP, [a.prefix for a in split])
        atoms = sorted([a for a in atoms if a not in split] + finer, key=lambda a: a.start)
    if not atoms:
        return []
    sizes = [a.size for a in atoms]
    cuts = even_cuts(sizes, shards, smallest_capacity(sizes, shards))
    return [atoms[c].start if c < len(atoms) else 2**63 for c in cuts]


def shard_rows(rows: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """``rows`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` has a long column ``size`` above 0 and a long column ``_group``, the
    hash of what must stay together; neither holds nulls. No two shards differ
    by more than the groups force: the largest shard is as small as any
    contiguous cut of the hash order allows. A group larger than an equal share
    fills a shard of its own. Slots follow the hash, then ``order``. An empty
    table gives no rows.
    """
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("size")), "shard-groups")
    shard = F.lit(0)
    for start in shard_starts(groups, shards):
        if start < 2**63:
            shard = shard + (F.col("_group") >= F.lit(start).cast("long")).cast("int")
        # A start past the last group leaves the later shards empty.
    numbered = rows.withColumn("shard", shard).withColumn("_one", F.lit(1).cast("long"))
    return running_totals(numbered, "shard", ["_group", *order], "_one", "slot").drop("_one")


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of near equal bytes, equal texts together.

    A document's size is the UTF-8 length of its text plus one; a null text is
    empty and shares a shard with empty texts. Repeated rows each get a slot.
    """
    text = text_or_empty()
    docs = table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_group"),
    )
    return shard_rows(docs, shards, ["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
