"""Book catalogs, portfolio snapshots and checks shared by all landing tables.

Records are read from the typed parse of each file (``from_xml``) and
exploded with their position, so one file never has to be split and the
per-file work stays a narrow, shuffle-free projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.fold import fold_case, fold_name
from strata.functions.text import SIGNED_DECIMAL, UNSIGNED_DECIMAL, blank_to_null, number_or_null, trim_text
from strata.functions.xmldoc import n_items, parse_documents
from strata.operators.records import document_summaries, whole_records
from strata.plans import schemas
from strata.plans.layers import write_table
from strata.sources.landing import SOURCES, landing_table, resolve_locations, text_profile

# Root element and record element of each document kind.
ROOTS = {
    "meter": (schemas.METER_ROOT, schemas.METER_RECORD, schemas.meter_root_type(False, False)),
    "books": (schemas.BOOK_ROOT, schemas.BOOK_RECORD, schemas.BOOK_ROOT_TYPE),
    "stocks": (schemas.STOCK_ROOT, schemas.STOCK_RECORD, schemas.STOCK_ROOT_TYPE),
}


def parse_kind(docs: DataFrame, kind: str) -> DataFrame:
    """Landing rows of one document kind with the ``doc`` verdict and typed root."""
    root, _, root_type = ROOTS[kind]
    return parse_documents(docs, root, root_type, ("doc_id", "location", "path", "arrived_at"))


def _records(docs: DataFrame, kind: str, name: str, pos: str, extra: list[Column] | None = None) -> DataFrame:
    _, record, _ = ROOTS[kind]
    parsed = parse_kind(docs, kind).where(F.col("doc.ok"))
    return parsed.select(
        "doc_id",
        "location",
        "path",
        "arrived_at",
        *(extra or []),
        F.posexplode(F.col("doc.root")[record]).alias(pos, name),
    ).withColumn(pos, F.col(pos).cast("int"))


def book_records(docs: DataFrame) -> DataFrame:
    """One row per book directly under the catalog root: ``doc_id``, ``book_pos``, typed ``book``."""
    return _records(docs, "books", "book", "book_pos")


def stock_records(docs: DataFrame) -> DataFrame:
    """One row per stock under the portfolio root, with the root's namespace attribute."""
    return _records(docs, "stocks", "stock", "stock_pos", [F.col("doc.root")["@xmlns:dt"].alias("namespace")])


def book_fields(book: Column) -> list[Column]:
    """Book fields as text: id as written, elements trimmed, empty as NULL."""
    return [book["@id"].alias("book_id")] + [blank_to_null(book[f]).alias(f) for f in schemas.BOOK_FIELDS]


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_records(landing_table(spark, base_dir, "book_docs"))


def _stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_records(landing_table(spark, base_dir, "stock_docs"))


# Books ---------------------------------------------------------------------


def scan_records(docs: DataFrame, tag: str, attributes: list[str], fields: list[str], rejects_table: str | None = None, fail_on_broken: bool = False) -> DataFrame:
    """The elements ``tag`` directly under the root of each file, whatever the root, with the declared fields as text.

    Names match as written. Nothing is retyped; an empty or missing field is
    null, and of a field that repeats the last one counts. A broken file is left
    out and listed in ``rejects_table`` if one is named; with ``fail_on_broken`` it
    ends the job instead.
    """
    rows = whole_records(docs.select("doc_id", "path", "xml"))
    if fail_on_broken:
        message = F.concat(F.lit("not a well-formed XML file: "), F.coalesce("path", F.lit("?")), F.lit(", "), F.col("error"))
        rows = rows.where(F.when(F.col("error").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))
    elif rejects_table:
        write_table(rows.where("error IS NOT NULL").select("doc_id", "path", "error"), rejects_table)
    record = F.col("record")
    return rows.where(F.col("record_tag") == tag).select("doc_id", F.col("tag_pos").alias("pos"), F.parse_json("record").alias("record")).select(
        "doc_id",
        "pos",
        *(F.try_variant_get(record, f"$['@{name}']", "string").alias(name) for name in attributes),
        *(_field_text(record, name).alias(name) for name in fields),
    )


def _field_text(record: Column, name: str) -> Column:
    """The text of a record's child element, also if it has attributes."""
    last = F.coalesce(
        F.element_at(F.try_variant_get(record, f"$['{name}']", "array<variant>"), -1), F.try_variant_get(record, f"$['{name}']", "variant")
    )
    text = F.when(F.schema_of_variant(last) == "STRING", F.try_variant_get(last, "$", "string"))
    return F.coalesce(text, F.try_variant_get(last, "$['#text']", "string"))


def xml_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book records with every field a string exactly as written (no type guessing)."""
    rows = scan_records(landing_table(spark, base_dir, "book_docs"), schemas.BOOK_RECORD, ["id"], list(schemas.BOOK_FIELDS))
    return rows.withColumnRenamed("pos", "book_pos")


def books_typed(
    spark: SparkSession, base_dir: str, table: str | None = None, rejects_table: str | None = None
) -> DataFrame:
    """Books with price as a double and publish date as a date, flagging values that do not parse."""
    b = F.col("book")
    price_text = blank_to_null(b["price"])
    date_text = blank_to_null(b["publish_date"])
    iso = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_text).when(
        date_text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.regexp_replace(date_text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2"),
    )
    rows = _books(spark, base_dir).select(
        "doc_id",
        "book_pos",
        b["@id"].alias("book_id"),
        price_text.alias("price_text"),
        number_or_null(price_text, UNSIGNED_DECIMAL).alias("price"),
        date_text.alias("date_text"),
        iso.try_cast("date").alias("publish_date"),
    )
    rejected = (F.col("price_text").isNotNull() & F.col("price").isNull()) | (
        F.col("date_text").isNotNull() & F.col("publish_date").isNull()
    )
    rows = rows.withColumn("rejected", rejected)
    if table:
        rows = write_table(rows, table)
    if rejects_table:
        write_table(rows.where("rejected"), rejects_table)
    return rows


def books_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books per genre, with case and spacing variants counted together."""
    rows = _books(spark, base_dir).select(fold_name(F.col("book")["genre"]).alias("genre_norm"), F.col("book")["@id"].alias("id"))
    return rows.groupBy("genre_norm").agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_books"))


def books_author_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books per author, with case and spacing variants of a name counted together."""
    rows = _books(spark, base_dir).select(fold_name(F.col("book")["author"]).alias("author_norm"), F.col("book")["@id"].alias("id"))
    return rows.groupBy("author_norm").agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_books"))


def books_missing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each book field is absent or present but empty."""
    b = F.col("book")
    fields = ["@id", *schemas.BOOK_FIELDS]
    books = _books(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for f in fields:
        aggs.append(F.count(F.when(b[f].isNull(), 1)).alias(f"absent_{f}"))
        aggs.append(F.count(F.when(b[f].isNotNull() & (trim_text(b[f]) == ""), 1)).alias(f"empty_{f}"))
    totals = books.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"`absent_{f}`").alias("n_absent"),
                    F.col(f"`empty_{f}`").alias("n_empty"),
                )
                for f in fields
            ]
        )
    )
    return totals.select("n_records", stack.alias("s")).select("s.field", "n_records", "s.n_absent", "s.n_empty")


def current_books(records: DataFrame) -> DataFrame:
    """One current record per book id: the latest file, then doc id, then position, wins.

    ``max_by`` is aggregated partially before the shuffle, so a book re-sent in
    many catalogs is reduced map-side.
    """
    b = F.col("book")
    rows = records.where(b["@id"].isNotNull()).select(
        b["@id"].alias("book_id"),
        F.struct(*book_fields(b)[1:], "doc_id", "arrived_at").alias("rec"),
        F.struct("arrived_at", "doc_id", "book_pos").alias("ord"),
    )
    won = rows.groupBy("book_id").agg(F.max_by("rec", "ord").alias("rec"))
    return won.select("book_id", *[F.col(f"rec.{f}").alias(f) for f in (*schemas.BOOK_FIELDS, "doc_id", "arrived_at")])


BOOK_CURRENT_COLUMNS = ("book_id", *schemas.BOOK_FIELDS, "doc_id", "arrived_at")


def books_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books sent more than once with differing content."""
    b = F.col("book")
    rows = _books(spark, base_dir).where(b["@id"].isNotNull()).select(
        b["@id"].alias("book_id"),
        "arrived_at",
        F.xxhash64(F.array(*[blank_to_null(b[f]) for f in schemas.BOOK_FIELDS])).alias("h1"),
        F.sha2(F.to_json(F.array(*[blank_to_null(b[f]) for f in schemas.BOOK_FIELDS])), 256).alias("h2"),
    )
    agg = rows.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("h1", "h2").alias("n_versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return agg.where(F.col("n_versions") >= 2)


def books_description_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term index over current descriptions: books using each word and total uses.

    Terms are maximal runs of Unicode letters and digits, case-folded. Counts
    are combined per (book, term) first, then per term, both with partial
    aggregation, so a very common word does not gather its rows in one task.
    """
    current = current_books(_books(spark, base_dir)).where(F.col("description").isNotNull())
    terms = current.select(
        "book_id",
        F.explode(F.split(fold_case(F.col("description")), r"[^\p{L}\p{N}]+")).alias("term"),
    ).where(F.col("term") != "")
    per_book = terms.groupBy("book_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_book.groupBy("term").agg(F.count(F.lit(1)).alias("n_books"), F.sum("n").alias("n_occurrences"))


# Stocks --------------------------------------------------------------------


def _price_text(stock: Column) -> Column:
    return blank_to_null(stock["price"]["#text"])


def stock_symbol(stock: Column) -> Column:
    return F.upper(blank_to_null(stock["symbol"]))


def document_fields_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The portfolio's namespace attribute repeated on every stock of the file."""
    s = F.col("stock")
    return _stocks(spark, base_dir).select(
        "doc_id", "stock_pos", "namespace", blank_to_null(s["symbol"]).alias("symbol"), s["@exchange"].alias("exchange")
    )


def records_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stock, whether the file has one or many, with its position and file count."""
    parsed = parse_kind(landing_table(spark, base_dir, "stock_docs"), "stocks").where(F.col("doc.ok"))
    stocks = F.col("doc.root.stock")
    return parsed.select(
        "doc_id", n_items(stocks).cast("int").alias("n_in_file"), F.posexplode(stocks).alias("pos", "stock")
    ).select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "n_in_file",
        blank_to_null(F.col("stock")["symbol"]).alias("symbol"),
    )


def stock_invalid_prices(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Stock records whose price is missing, empty or not a number."""
    s = F.col("stock")
    price = s["price"]
    text = _price_text(s)
    numeric = F.coalesce(text.rlike(SIGNED_DECIMAL), F.lit(False))
    rows = _stocks(spark, base_dir).where(~numeric).select(
        "doc_id",
        "stock_pos",
        trim_text(s["symbol"]).alias("symbol"),
        text.alias("price_text"),
        F.when(price.isNull(), "missing").when(text.isNull(), "empty").otherwise("not_numeric").alias("reason"),
    )
    if table:
        return write_table(rows, table)
    return rows


def priced_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock records with a symbol and a numeric price."""
    s = F.col("stock")
    return _stocks(spark, base_dir).select(
        "doc_id",
        "stock_pos",
        "arrived_at",
        stock_symbol(s).alias("symbol"),
        s["@exchange"].alias("exchange"),
        number_or_null(_price_text(s), SIGNED_DECIMAL).alias("price"),
    ).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())


def latest_prices(priced: DataFrame) -> DataFrame:
    """Latest numeric price per symbol: greatest arrival, doc id, then position."""
    won = priced.groupBy("symbol").agg(
        F.max_by(F.struct("price", "exchange", "doc_id", "arrived_at"), F.struct("arrived_at", "doc_id", "stock_pos")).alias("w")
    )
    return won.select("symbol", "w.price", "w.exchange", "w.doc_id", "w.arrived_at")


def stock_latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price per symbol across all portfolio snapshots."""
    return latest_prices(priced_stocks(spark, base_dir))


def stock_exchange_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, symbols and price range per exchange, case and spacing variants together."""
    s = F.col("stock")
    rows = _stocks(spark, base_dir).select(
        F.lower(trim_text(s["@exchange"])).alias("exchange_norm"),
        stock_symbol(s).alias("symbol"),
        number_or_null(_price_text(s), SIGNED_DECIMAL).alias("price"),
    )
    return rows.groupBy("exchange_norm").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("symbol").alias("n_symbols"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


# Each file of every landing table with the URI of its named location.
XML_LOCATION_SCAN_SQL = """
WITH files AS (
    SELECT 'meter' AS source, doc_id, location, path FROM meter_docs
    UNION ALL SELECT 'books', doc_id, location, path FROM book_docs
    UNION ALL SELECT 'stocks', doc_id, location, path FROM stock_docs
), locs AS (
    SELECT lower(location) AS k, min(base_uri) AS base_uri FROM xml_locations GROUP BY lower(location)
)
SELECT f.source, f.doc_id, f.location, f.path,
       CASE WHEN l.base_uri IS NOT NULL THEN l.base_uri || f.path END AS uri,
       l.base_uri IS NOT NULL AS resolved
FROM files f LEFT JOIN locs l ON lower(f.location) = l.k
"""


# All landing tables --------------------------------------------------------


def all_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three landing tables stacked, with a ``source`` label."""
    frames = [
        landing_table(spark, base_dir, table).select(F.lit(source).alias("source"), "doc_id", "location", "path", "arrived_at", "xml")
        for source, table in SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def xml_parse_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: whether it parsed, its root tag and how many records of its kind are directly under the root."""
    rows = document_summaries(all_landing(spark, base_dir).select("source", "doc_id", "xml"))
    counts = F.from_json("children", "map<string,int>")
    n_records = F.lit(0)
    for kind, (_, record, _) in ROOTS.items():
        n_records = F.when(F.col("source") == kind, F.coalesce(F.try_element_at(counts, F.lit(record)), F.lit(0))).otherwise(n_records)
    ok = F.col("error").isNull()
    return rows.select("source", "doc_id", ok.alias("ok"), "root_tag", F.when(ok, n_records).alias("n_records"))


def xml_quarantine(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Broken files of every landing table, with the reason."""
    blank = F.coalesce("xml", F.lit("")).rlike(r"^\s*$").alias("blank")
    docs = all_landing(spark, base_dir).select("source", "doc_id", "location", "path", "arrived_at", blank, "xml")
    rows = document_summaries(docs).where("error IS NOT NULL")
    reason = F.when(F.col("blank"), "empty").otherwise("malformed").alias("reason")
    rows = rows.select("source", "doc_id", "location", "path", "arrived_at", reason)
    if table:
        return write_table(rows, table)
    return rows


def xml_text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter file whole, with its size and root tag, before any parsing."""
    return text_profile(landing_table(spark, base_dir, "meter_docs"))


def xml_location_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file of every landing table with the full URI of its named location."""
    docs = all_landing(spark, base_dir).drop("xml", "arrived_at")
    resolved = resolve_locations(docs, landing_table(spark, base_dir, "xml_locations"))
    return resolved.select("source", "doc_id", "location", "path", "uri", F.col("uri").isNotNull().alias("resolved"))
