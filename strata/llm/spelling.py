"""Group the spelling variants of words by single edits, without comparing the whole vocabulary.

A longer word of M letters and one that differs by a single edit agree outside
one place. Cut into quarters, the longer word therefore has a quarter outside of
which both are equal. Words are dealt by what is left without each quarter, so a
word meets only words that already share three quarters of it.

Words that meet are compared as dense tiles: their letters fill a padded matrix,
and all its rows are compared at once. If the lengths of the common beginning
and the common end add up to the longer length less one, a single edit leads
from one word to the other. A crowded group is cut into blocks, and each pair of
blocks is a tile of its own, so no task holds a whole group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, text_or_empty

#: Bytes of text after which a task passes on the words that it has counted.
COUNTED = 1 << 26
#: Letters in a block of a crowded group.
BLOCK = 1 << 11
#: Cells that are compared at once, a few bytes each.
CELLS = 1 << 22
PARTS = 4


def count_words(texts: DataFrame, letters: int) -> DataFrame:
    """How often each word of at least so many ``letters`` occurs in the column ``text``: ``word``, ``n``."""
    # All letters are single bytes in Latin-1, and characters that it lacks become question marks.
    run = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % letters)

    def passed_on(seen: Counter[bytes]) -> pa.RecordBatch:
        found = pa.array([w.decode("latin-1") for w in seen], pa.string())
        return pa.RecordBatch.from_pydict({"word": found, "n": pa.array(list(seen.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        size = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(run.findall(text.encode("latin-1", "replace").lower()))
                size += len(text)
                if size > COUNTED:
                    yield passed_on(seen)
                    seen, size = Counter(), 0
        yield passed_on(seen)

    counted = texts.select(text_or_empty()).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _without_a_part(words: DataFrame) -> DataFrame:
    """Each word once for each quarter, as the longer and as the shorter of two words, with a hash of the rest."""
    as_longer = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    parts = as_longer.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    begin, end = (F.expr(f"CAST(longer * (part + {k}) DIV {PARTS} AS INT)") for k in (0, 1))
    rest = F.xxhash64("longer", "part", F.substring("word", F.lit(1), begin), F.right("word", F.col("longer") - end))
    return parts.withColumn("rest", rest)


def _in_tiles(words: DataFrame) -> DataFrame:
    """The words that share a rest with another, once for each tile in which their block is compared."""
    met = _without_a_part(words)
    sizes = met.groupBy("rest").agg(F.count("*").alias("size"), F.max("longer").alias("width")).where("size > 1")
    blocks = F.least("size", F.ceil(F.col("size") * F.col("width") / BLOCK)).cast("int")
    dealt = met.join(sizes.select("rest", blocks.alias("blocks")), "rest").withColumn(
        "block", F.pmod(F.xxhash64("word"), "blocks").cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("*", other).select(
        "rest", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "longer", "part", "word", "n"
    )


def _common(letters: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For all pairs of rows in each tile, how many of the first letters are equal, ``most`` at most."""
    differ = letters[:, :, None] != letters[:, None]
    return np.where(differ.any(-1), np.minimum(differ.argmax(-1), most), most)


def _compare(words: list[bytes], numbers: np.ndarray, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with near words in their tile: position, number of near words, position of the most frequent one.

    A row of ``tiles`` holds the positions of one tile's words in alphabetical
    order, then -1. ``numbers`` has the rows low, high, block, longer, part and n.
    """
    there = tiles >= 0
    low, high, block, longer, part, n = numbers[:, tiles]
    spelled = [words[at] if at >= 0 else b"" for at in tiles.ravel().tolist()]
    length = np.array([len(w) for w in spelled]).reshape(tiles.shape)
    width = max(1, int(length.max()))
    ahead, back = (np.array(s, f"S{width}").view(np.uint8).reshape(*tiles.shape, width) for s in (spelled, [w[::-1] for w in spelled]))
    shorter, longest = (of(length[:, :, None], length[:, None]) for of in (np.minimum, np.maximum))
    begin, end = _common(ahead, shorter), _common(back, shorter)
    near = (begin + end >= longest - 1) & (longest - shorter <= 1) & there[:, :, None] & there[:, None]
    near &= (longest == longer[:, :, None]) & (longer[:, :, None] == longer[:, None]) & (part[:, :, None] == part[:, None])
    # Two words can share several rests; the pair counts in the quarter where their common beginning ends.
    near &= (PARTS * np.minimum(begin, longest - 1) + PARTS - 1) // np.maximum(longest, 1) == part[:, :, None]
    own = (low == high)[:, :, None]
    near &= np.where(own, ~np.eye(tiles.shape[1], dtype=bool), block[:, :, None] != block[:, None])
    most = np.where(near, n[:, None], -1).argmax(-1)
    found = near.any(-1)
    return tiles[found], near.sum(-1)[found], np.take_along_axis(tiles, most, 1)[found]


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted rows, parted only where a tile ends, and where each tile begins (one entry more than tiles)."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if rows.num_rows:
            starts = _starts(rows)
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts
            held = rows.slice(starts[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    tile = np.stack([rows.column(c).to_numpy() for c in ("rest", "low", "high")])
    return np.flatnonzero(np.r_[True, (tile[:, 1:] != tile[:, :-1]).any(0)])


def _near_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word in each tile, how many near words it has there and the most frequent of them."""
    for rows, starts in _whole_tiles(batches):
        words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
        numbers = np.stack([rows.column(c).to_numpy() for c in ("low", "high", "block", "longer", "part", "n")]).astype(np.int64)
        sizes, widths = np.diff(starts), numbers[3, starts[:-1]]
        rooms = 1 << np.ceil(np.log2(sizes)).astype(int)
        for room in np.unique(rooms[sizes > 1]).tolist():
            # Tiles of about the same size are compared together, the widest first.
            left = np.flatnonzero((rooms == room) & (sizes > 1))
            left = left[np.argsort(-widths[left], kind="stable")]
            while len(left):
                now = max(1, CELLS // (room * room * int(widths[left[0]])))
                places = np.arange(room)
                tiles = np.where(places < sizes[left[:now], None], starts[left[:now], None] + places, -1)
                word, near, most = _compare(words, numbers, tiles)
                left = left[now:]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("word").take(pa.array(word)), pa.array(near), *(rows.column(c).take(pa.array(most)) for c in ("n", "word"))],
                    names=["word", "n_near", "near_n", "near"],
                )


def near_words(words: DataFrame) -> DataFrame:
    """Words (``word``, ``n``) that a single edit leads to another: ``n_near`` of them, the most frequent with its ``near_n``."""
    tiles = _in_tiles(words).repartition("rest", "low", "high").sortWithinPartitions("rest", "low", "high", "word")
    found = tiles.mapInArrow(_near_in_tiles, "word string, n_near long, near_n long, near string")
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", F.col("first.word").alias("near"), (-F.col("first.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word in ``forms`` (``word``, ``root``), whose ``root`` is the next one at first.

    Each round doubles the steps taken. Counts grow tenfold or so with every
    step, so a few rounds reach all ends.
    """
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = F.col("next").isNotNull().alias("moved")
        forms = stored(forms.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), moved), "word-roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")


def group_spellings(texts: DataFrame, letters: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Every word of the column ``text`` with the word that it is most likely a variant of.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case; those of fewer than ``letters`` letters or ``least`` occurrences are left
    out. Two words are near if one inserted, deleted or replaced letter leads from
    one to the other. Columns: ``word``, its occurrences ``n``, the number of near
    words ``n_near``, and ``form``, the near word with the most occurrences
    ``form_n`` (of equal ones the first by code point), if it has at least ``factor``
    times those of the word, else null. ``root`` is where following the forms ends,
    the word itself if it has none.

    Null and empty texts have no words, repeated rows count again, an empty table
    gives no rows, and other columns are ignored.
    """
    words = stored(count_words(texts, letters).where(F.col("n") >= least), "word-counts")
    close = F.col("near_n") >= factor * F.col("n")
    found = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(close, F.col("near")).alias("form"),
            F.when(close, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
