"""Reports on meter channels as series over time: filled gaps, system peaks, forecasts and outages.

Register channels hold cumulative reads, which would swamp any sum, so the usage
reports leave them out before the latest delivery of a channel-day is chosen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import number_or_null, trim_text, wall_clock
from strata.plans import meter
from strata.plans.layers import unique_name, write_table
from strata.plans.meter_reports import channel_days, daily_usage, days_without_delivery, hourly_usage
from strata.session import checkpoint_root
from strata.sources.landing import landing_table

FORECAST_FROM = date(2026, 5, 18)
#: Days of history that the recent methods of the forecast look at.
RECENT_DAYS = 28


def _channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return meter.channels(meter.parse_meter(landing_table(spark, base_dir, "meter_docs")))


def without_registers(chans: DataFrame) -> DataFrame:
    """Channels that hold use per interval, not cumulative register reads."""
    marked = F.coalesce(F.lower(trim_text(F.col("ch")["@IsRegister"])) == "true", F.lit(False))
    return chans.where(~marked)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, for reports that read it more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Filled series -----------------------------------------------------------------


def filled_series(chans: DataFrame) -> DataFrame:
    """Every slot of every interval set, with missing values on the line between their measured neighbours.

    A set qualifies when its period has an end after its start, and a declared
    number of readings that splits it into slots of a minute or more; that also
    bounds its slots. ``source`` tells how a value came about: ``measured``,
    ``interpolated`` between two measured slots, ``carried`` from the only side that
    has one, or ``none``.
    """
    s = F.col("s")
    sets = chans.select(
        "doc_id",
        F.col("channel_pos").cast("int").alias("channel_pos"),
        F.get(F.col("ch")["ChannelID"], 0)["@ServicePointChannelID"].alias("servicepointchannelid"),
        F.posexplode(meter.channel_sets(F.col("ch"))).alias("set_pos", "s"),
    ).select(
        "doc_id",
        "channel_pos",
        F.col("set_pos").cast("int").alias("set_pos"),
        "servicepointchannelid",
        wall_clock(meter.set_period(s)["@StartTime"]).alias("mon_start"),
        wall_clock(meter.set_period(s)["@EndTime"]).alias("mon_end"),
        s["@NumberOfReadings"].alias("declared_text"),
        F.transform(meter.set_readings(s), lambda r: number_or_null(r["@VALUE"])).alias("readings"),
    )
    split = meter.with_slots(sets).where(F.col("slot_us") >= 60_000_000)
    slots = split.select("*", F.explode(F.sequence(F.lit(0), (F.col("n_slots") - 1).cast("int"))).alias("slot")).select(
        "doc_id",
        "channel_pos",
        "set_pos",
        "slot",
        "servicepointchannelid",
        F.timestamp_add("MICROSECOND", F.col("slot") * F.col("slot_us"), F.col("mon_start")).alias("slot_start"),
        F.get("readings", F.col("slot")).alias("measured"),
    )
    of_set = Window.partitionBy("doc_id", "channel_pos", "set_pos").orderBy("slot")
    point = F.when(F.col("measured").isNotNull(), F.struct("slot", "measured"))
    near = slots.withColumn("before", F.last(point, True).over(of_set.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "after", F.first(point, True).over(of_set.rowsBetween(0, Window.unboundedFollowing))
    )
    before, after = F.col("before"), F.col("after")
    share = (F.col("slot") - before["slot"]) / (after["slot"] - before["slot"])
    value = (
        F.when(F.col("measured").isNotNull(), F.col("measured"))
        .when(before.isNotNull() & after.isNotNull(), before["measured"] + (after["measured"] - before["measured"]) * share)
        .otherwise(F.coalesce(before["measured"], after["measured"]))
    )
    source = (
        F.when(F.col("measured").isNotNull(), "measured")
        .when(before.isNotNull() & after.isNotNull(), "interpolated")
        .when(before.isNotNull() | after.isNotNull(), "carried")
        .otherwise("none")
    )
    return near.select(
        "doc_id", "channel_pos", "set_pos", "slot", "servicepointchannelid", "slot_start", value.alias("value"), source.alias("source")
    )


def meter_filled_series(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The complete series of the latest deliveries, written as a table."""
    series = filled_series(meter.latest_channels(_channels(spark, base_dir)))
    return write_table(series, table or unique_name("meter_filled"))


# System peak -------------------------------------------------------------------


def coincident_peak(hourly: DataFrame) -> DataFrame:
    """Each month's hour of the greatest load over all channels, and each channel's part in it.

    ``hourly`` has ``servicepointchannelid``, ``hour_start`` and ``total_kwh``. Loads are
    compared after rounding to six decimals, and the earliest of equal ones wins.
    """
    known = hourly.where("total_kwh IS NOT NULL").select("servicepointchannelid", "hour_start", "total_kwh")
    load = known.groupBy("hour_start").agg(F.sum("total_kwh").alias("system_kwh"))
    month = F.trunc(F.to_date("hour_start"), "month").alias("month")
    first = F.struct((-F.round("system_kwh", 6)).alias("least"), "hour_start")
    peaks = load.groupBy(month).agg(F.min_by(F.struct("hour_start", "system_kwh"), first).alias("peak"))
    peaks = peaks.select("month", F.col("peak.hour_start").alias("peak_hour"), F.col("peak.system_kwh").alias("system_kwh"))
    share = F.when(F.col("system_kwh") != 0, F.col("channel_kwh") / F.col("system_kwh"))
    # One row for each month.
    return known.join(F.broadcast(peaks), F.col("hour_start") == F.col("peak_hour")).select(
        "month", "servicepointchannelid", "peak_hour", F.col("total_kwh").alias("channel_kwh"), "system_kwh"
    ).withColumn("share", share)


def meter_coincident_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each channel used in each month's system peak hour."""
    latest = meter.latest_readings(without_registers(_channels(spark, base_dir)))
    return coincident_peak(_kept(hourly_usage(meter.reading_intervals(latest))))


# Forecast ----------------------------------------------------------------------

#: Columns of the methods' expectations.
METHODS = ("median", "recent", "by_weekday")


def _typical(history: DataFrame, until: str) -> DataFrame:
    """What each method expects of each channel on each day of the week, from the days before column ``until``.

    ``median`` is the channel's median day, ``recent`` that of its last weeks, and
    ``by_weekday`` moves the recent median by how the day of the week differs.
    """
    own = history.where(F.col("day") < F.col(until)).withColumn("weekday", F.dayofweek("day"))
    last = F.when(F.col("day") >= F.date_sub(F.col(until), RECENT_DAYS), F.col("total_kwh"))
    middle = own.groupBy("servicepointchannelid").agg(F.median("total_kwh").alias("median"), F.median(last).alias("recent"))
    middle = middle.withColumn("recent", F.coalesce("recent", "median"))
    by_weekday = own.groupBy("servicepointchannelid", "weekday").agg(F.median("total_kwh").alias("own"), F.count("*").alias("n"))
    weekdays = middle.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    # A few days say little about a weekday, so they only move the estimate part of the way.
    moved = F.col("recent") + (F.col("own") - F.col("median")) * F.col("n") / (F.col("n") + 2)
    return weekdays.join(by_weekday, ["servicepointchannelid", "weekday"], "left").select(
        "servicepointchannelid", "weekday", "median", "recent", F.coalesce(moved, "recent").alias("by_weekday")
    )


def forecast(daily: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Expected use of each channel on each of ``n_days`` days from ``first_day`` on, from the days before only.

    A channel's forecast is its median day, unless another method would have been
    clearly better over the last ``n_days`` days of history: by a fifth at least, on
    half of these days or more.
    """
    history = daily.where(F.col("total_kwh").isNotNull() & (F.col("day") < F.lit(first_day)))
    history = history.select("servicepointchannelid", "day", "total_kwh").withColumn("now", F.lit(first_day))
    history = history.withColumn("tested_from", F.date_sub("now", n_days))
    tested = history.where("day >= tested_from").withColumn("weekday", F.dayofweek("day"))
    tested = tested.join(_typical(history, "tested_from"), ["servicepointchannelid", "weekday"])
    errors = [F.avg(F.abs(F.col("total_kwh") - F.col(c))) for c in METHODS]
    best = tested.groupBy("servicepointchannelid").agg(F.array(*errors).alias("errors"), F.count("*").alias("n"))
    least = F.array_min("errors")
    clear = (2 * F.col("n") >= n_days) & (least < 0.8 * F.col("errors")[0])
    best = best.select("servicepointchannelid", F.when(clear, F.array_position("errors", least).cast("int")).alias("method"))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("ahead")
    days = history.select("servicepointchannelid").distinct().select("*", ahead)
    days = days.select("servicepointchannelid", F.date_add(F.lit(first_day), F.col("ahead")).alias("day"))
    expected = days.withColumn("weekday", F.dayofweek("day")).join(_typical(history, "now"), ["servicepointchannelid", "weekday"])
    chosen = F.element_at(F.array(*METHODS), F.coalesce("method", F.lit(1)))
    return expected.join(best, "servicepointchannelid", "left").select("servicepointchannelid", "day", chosen.alias("predicted_kwh"))


def forecast_error(predicted: DataFrame, daily: DataFrame) -> DataFrame:
    """How far a forecast is off on the days whose total is known: their number and the mean absolute error."""
    known = predicted.join(daily.where("total_kwh IS NOT NULL"), ["servicepointchannelid", "day"])
    return known.agg(F.count("*").alias("n_days"), F.avg(F.abs(F.col("total_kwh") - F.col("predicted_kwh"))).alias("mean_error"))


def meter_usage_forecast(
    spark: SparkSession, base_dir: str, first_day: date = FORECAST_FROM, n_days: int = 14, table: str | None = None
) -> DataFrame:
    """Two weeks of daily use for each channel, written as a table, with the error in ``<table>_error``."""
    daily = _kept(daily_usage(meter.latest_readings(without_registers(_channels(spark, base_dir)))))
    table = table or unique_name("meter_forecast")
    predicted = write_table(forecast(daily, first_day, n_days), table)
    write_table(forecast_error(predicted, daily), f"{table}_error")
    return predicted


# Closed months -----------------------------------------------------------------


def month_corrections(chans: DataFrame, days_open: int = 3) -> DataFrame:
    """What files that came after a month was closed for billing changed in it, per channel.

    A month closes ``days_open`` days after its end. A day's closed total comes from
    the files that had arrived by then, its final total from all; days are compared
    after rounding to six decimals.
    """
    start = F.to_date(wall_clock(F.col("ch")["@StartDate"]))
    closes = F.date_add(F.add_months(F.trunc(start, "month"), 1), days_open).cast("timestamp_ntz")
    closed, final = (
        daily_usage(meter.latest_readings(files)).select("servicepointchannelid", "day", F.col("total_kwh").alias(name))
        for files, name in ((chans.where(F.col("arrived_at") < closes), "closed"), (chans, "final"))
    )
    days = closed.join(final, ["servicepointchannelid", "day"], "full_outer")
    differ = ~F.round("closed", 6).eqNullSafe(F.round("final", 6))
    found = days.groupBy(F.trunc("day", "month").alias("month"), "servicepointchannelid").agg(
        F.sum("closed").alias("closed_kwh"),
        F.sum("final").alias("final_kwh"),
        F.count_if(differ).cast("int").alias("n_days_changed"),
        F.count_if(differ & F.col("closed").isNull()).cast("int").alias("n_days_added"),
        F.count_if(differ & F.col("final").isNull()).cast("int").alias("n_days_lost"),
    )
    change = F.round(F.coalesce("final_kwh", F.lit(0.0)) - F.coalesce("closed_kwh", F.lit(0.0)), 6).alias("change_kwh")
    columns = ["month", "servicepointchannelid", "closed_kwh", "final_kwh", change, "n_days_changed", "n_days_added", "n_days_lost"]
    return found.where("n_days_changed > 0").select(columns)


def meter_closed_month_corrections(spark: SparkSession, base_dir: str, days_open: int = 3) -> DataFrame:
    """Late changes to months already closed for billing."""
    return month_corrections(without_registers(_channels(spark, base_dir)), days_open)


# Outages -----------------------------------------------------------------------


def outage_spans(days: DataFrame, share: float = 0.25) -> DataFrame:
    """Runs of dates on which at least ``share`` of the expected channels deliver nothing.

    ``days`` has each channel's delivered days, once each. A channel is expected from
    its first to its last day. Only the calendar, one row for each date, is ever
    ordered as a whole.
    """
    silent = _kept(days_without_delivery(days))
    span = days.groupBy("servicepointchannelid").agg(F.min("day").alias("low"), F.max("day").alias("high"))
    turns = span.select(F.col("low").alias("day"), F.lit(1).alias("n")).union(span.select(F.date_add("high", 1), F.lit(-1)))
    turns = turns.groupBy("day").agg(F.sum("n").alias("n"))
    calendar = turns.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 DAY"))).alias("day"))
    expected = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    counted = silent.groupBy(F.col("missing_day").alias("day")).agg(F.count("*").alias("n_silent"))
    dates = calendar.join(turns, "day", "left").select("day", expected.alias("n_expected")).join(counted, "day", "left")
    silence = F.coalesce("n_silent", F.lit(0)) / F.col("n_expected")
    out = dates.where("n_expected > 0").withColumn("silence", silence).where(F.col("silence") >= share)

    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    of_run = Window.partitionBy("run")
    out = out.withColumn("run", run).select(
        "day",
        F.min("day").over(of_run).alias("first_day"),
        F.max("day").over(of_run).alias("last_day"),
        F.max("silence").over(of_run).alias("peak_share"),
    )
    n_days = F.date_diff("last_day", "first_day") + 1
    lost = silent.join(F.broadcast(out), silent["missing_day"] == out["day"])
    lost = lost.groupBy("first_day", "last_day", "peak_share", "servicepointchannelid").agg(F.count("*").alias("n"))
    found = lost.groupBy("first_day", "last_day", "peak_share").agg(
        F.count("*").alias("n_silent"), F.count_if(F.col("n") == n_days).alias("n_silent_throughout"), F.sum("n").alias("n_lost_days")
    )
    return found.select("first_day", "last_day", n_days.alias("n_days"), "n_silent", "n_silent_throughout", "n_lost_days", "peak_share")


def meter_outage_spans(spark: SparkSession, base_dir: str, share: float = 0.25) -> DataFrame:
    """Outages of the head end, from the days on which its channels sent nothing."""
    parsed = meter.parse_meter(landing_table(spark, base_dir, "headend_docs"), sets=False)
    return outage_spans(_kept(channel_days(meter.channels(parsed))), share)
