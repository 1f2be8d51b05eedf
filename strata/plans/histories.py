"""Reports that follow one symbol or channel through time.

A symbol's history can be long, so no report sorts it in one task. Records are
compared with the one before inside a day; across days only one row for each
day is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import number_or_null, trim_text, wall_clock
from strata.plans import meter
from strata.plans.documents import priced_stocks, stock_records, stock_symbol
from strata.sources.landing import landing_table


def with_previous(rows: DataFrame, key: str, value: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the ``value`` of the same key's previous row as ``name``, NULL for its first.

    ``order`` starts with the timestamp ``arrived_at``; ``value`` is never NULL.
    """
    dated = rows.withColumn("_day", F.to_date("arrived_at"))
    last = dated.groupBy(key, "_day").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_carried"))
    in_day = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(*order))
    return dated.withColumn(name, in_day).join(carried, [key, "_day"]).withColumn(name, F.coalesce(name, "_carried")).drop("_day", "_carried")


def stock_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each stock record's price against the symbol's previous snapshot."""
    rows = with_previous(priced_stocks(spark, base_dir), "symbol", "price", ["arrived_at", "doc_id", "stock_pos"], "prev_price")
    return rows.select(
        "doc_id", "stock_pos", "symbol", "arrived_at", "price", "prev_price", (F.col("price") - F.col("prev_price")).alias("change")
    )


def stock_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close per symbol and day, with the change since the previous close."""
    order = F.struct("arrived_at", "doc_id", "stock_pos")
    bars = priced_stocks(spark, base_dir).groupBy("symbol", F.to_date("arrived_at").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count("*").alias("n_prices"),
    )
    before = F.col("prev_close")
    change = F.when(before != 0, 100 * (F.col("close") - before) / before)
    return bars.withColumn("prev_close", F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))).withColumn("change_pct", change)


def stock_symbol_exchange_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols seen under more than one exchange, with the first and last one and the number of moves."""
    s = F.col("stock")
    rows = [
        stock_records(landing_table(spark, base_dir, name)).select(
            stock_symbol(s).alias("symbol"),
            F.lower(trim_text(s["@exchange"])).alias("exchange"),
            "arrived_at",
            "doc_id",
            F.lit(place).alias("source"),
            "stock_pos",
        )
        for place, name in enumerate(("stock_docs", "portfolio_docs"))
    ]
    seen = rows[0].union(rows[1]).where((F.col("symbol") != "") & (F.col("exchange") != ""))
    order = ["arrived_at", "doc_id", "source", "stock_pos"]
    moved = F.col("exchange") != F.col("before")
    return (
        with_previous(seen, "symbol", "exchange", order, "before")
        .groupBy("symbol")
        .agg(
            F.min_by("exchange", F.struct(*order)).alias("first_exchange"),
            F.max_by("exchange", F.struct(*order)).alias("last_exchange"),
            F.size(F.collect_set("exchange")).alias("n_exchanges"),
            F.count_if(moved).alias("n_moves"),
            F.max(F.when(moved, F.col("arrived_at"))).alias("last_moved_at"),
        )
        .where("n_exchanges > 1")
    )


def meter_gaps_within_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared, present and absent readings per channel and day, from the latest delivery of each."""
    latest = meter.latest_channels(meter.channels(meter.parse_meter(landing_table(spark, base_dir, "meter_docs"))))
    ch, one = F.col("ch"), F.col("one")
    sets = latest.select(
        F.get(ch["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        F.to_date(wall_clock(ch["@StartDate"])).alias("day"),
        F.explode(meter.channel_sets(ch)).alias("one"),
    )
    text = trim_text(one["@NumberOfReadings"])
    number = F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    readings = meter.set_readings(one)
    counted = sets.select(
        "servicepointchannelid",
        "day",
        F.when(number <= 2147483647, number).alias("declared"),
        F.greatest(F.size(readings), F.lit(0)).cast("long").alias("present"),
        F.greatest(F.size(F.filter(readings, lambda r: number_or_null(r["@VALUE"]).isNull())), F.lit(0)).alias("no_value"),
    )
    absent = F.greatest(F.coalesce(F.col("declared") - F.col("present"), F.lit(0)), F.lit(0))
    return counted.groupBy("servicepointchannelid", "day").agg(
        F.count("*").cast("int").alias("n_sets"),
        F.count_if(F.col("declared").isNull()).cast("int").alias("n_undeclared"),
        F.sum("declared").alias("n_declared"),
        F.sum("present").alias("n_present"),
        F.sum(absent).alias("n_absent"),
        F.sum("no_value").alias("n_no_value"),
    )
