"""Extract the main text of web pages, without what their site repeats on every page.

Each page's element subtrees are hashed and counted per host. Subtrees that
recur on many pages of a host are the site's template and are removed, with
what tags and class names mark as menus, adverts, comments and the like.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table, text_or_empty
from strata.llm.html_text import Page

#: A template stands on at least this many different pages of its host, and on this share of them.
FEWEST_PAGES, SMALLEST_SHARE = 5, 0.1
#: On so many different pages a subtree is a template, however large the host is.
ENOUGH_PAGES = 10
#: Template subtrees that are sent to the executors; more are joined to the pages.
PART_ROWS = 500_000


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Page(html).subtrees() for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_host"), batch.column("_page"), pa.array(found, pa.list_(pa.int64()))], names=["_host", "_page", "subtrees"]
        )


def _cleaned(pages: DataFrame, template: DataFrame) -> DataFrame:
    """Replace the html by the main text; the template's subtrees are sent to the pages."""
    by_host: dict[str, set[int]] = {}
    for row in template.collect():
        by_host.setdefault(row["_host"], set()).add(row["subtree"])
    sent = pages.sparkSession.sparkContext.broadcast(by_host)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("_host").to_pylist())
            yield _with_texts(batch, [Page(html).main_text(sent.value.get(host, frozenset())) for html, host in rows])

    return pages.mapInArrow(clean, pages.schema)


def _cleaned_by_join(pages: DataFrame, seen: DataFrame, template: DataFrame) -> DataFrame:
    """The same for any number of template subtrees: each page is joined with those it holds."""
    held = seen.select("_host", "_page", F.explode("subtrees").alias("subtree")).join(template, ["_host", "subtree"])
    held = held.groupBy("_host", "_page").agg(F.collect_list("subtree").alias("_template"))
    joined = pages.withColumn("_page", F.xxhash64("html")).join(held, ["_host", "_page"], "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("_template").to_pylist())
            yield _with_texts(batch, [Page(html).main_text(frozenset(held or ())) for html, held in rows])

    return joined.mapInArrow(clean, joined.schema).select(pages.columns)


def _with_texts(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    columns = [pa.array(texts, pa.string()) if n == "html" else c for n, c in zip(batch.schema.names, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def extract_text(
    pages: DataFrame,
    fewest_pages: int = FEWEST_PAGES,
    smallest_share: float = SMALLEST_SHARE,
    part_rows: int = PART_ROWS,
    enough_pages: int = ENOUGH_PAGES,
) -> DataFrame:
    """``pages`` with the main ``text`` in place of ``html``.

    ``pages`` has ``url`` and ``html``. A subtree is a template if at least
    ``fewest_pages`` different pages of the host hold it and these are
    ``smallest_share`` of its pages or ``enough_pages``; copies of a page count
    once, and an article's own paragraphs never count as template. Pages without a usable url share one nameless host. Null
    and empty pages have an empty text. A column ``text`` is replaced.

    Up to ``part_rows`` template subtrees are sent to the pages, and no page moves
    between tasks. More are joined to the pages.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.drop("text").withColumn("html", text_or_empty("html")).withColumn("_host", host)
    seen = pages.select("_host", F.xxhash64("html").alias("_page"), "html").mapInArrow(
        _subtrees, "_host string, _page long, subtrees array<long>"
    )
    seen = stored(seen.dropDuplicates(["_host", "_page"]), "page-subtrees")
    hosts = seen.groupBy("_host").agg(F.count("*").alias("pages"))
    often = seen.select("_host", F.explode("subtrees").alias("subtree")).groupBy("_host", "subtree").agg(F.count("*").alias("n"))
    template = often.where(F.col("n") >= fewest_pages).join(hosts, "_host").where(F.col("n") >= F.least(smallest_share * F.col("pages"), F.lit(enough_pages)))
    template = stored(template.select("_host", "subtree"), "site-templates")
    few = template.count() <= part_rows
    pages = _cleaned(pages, template) if few else _cleaned_by_join(pages, seen, template)
    return pages.withColumnRenamed("html", "text").drop("_host")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
