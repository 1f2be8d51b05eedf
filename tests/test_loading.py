"""Loads that fail half-way, files read from folders, and records too large for a value."""

import pytest
from conftest import landing
from pyspark.sql import functions as F

from strata.operators.upsert import merge_latest
from strata.plans import jobs
from strata.plans.layers import drop_tables, write_table
from strata.session import session_setting
from strata.sources.landing import location_files

CHANNEL = (
    "<Channels><Channel StartDate='2026-03-0{0}T00:00:00' EndDate='2026-03-0{0}T23:00:00'><ChannelID ServicePointChannelID='A:{0}'/>"
    "<ContiguousIntervalSets><ContiguousIntervalSet NumberOfReadings='2'><TimePeriod StartTime='2026-03-0{0}T00:00:00' "
    "EndTime='2026-03-0{0}T02:00:00'/><Readings><Reading VALUE='1.5' STATUSREF='2'/><Reading VALUE='0.5' STATUSREF='2'/></Readings>"
    "</ContiguousIntervalSet></ContiguousIntervalSets></Channel></Channels>"
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k int, at int, v string")


@pytest.mark.parametrize("partition_by", [None, "k"])
def test_a_merge_that_fails_changes_nothing(spark, partition_by):
    table = f"merge_target_{partition_by}"
    merge_latest(_rows(spark, [(1, 1, "a"), (2, 1, "b"), (3, 5, "c")]), table, ["k"], ["at"], partition_by)
    batch = _rows(spark, [(2, 2, "new"), (3, 2, "old"), (4, 2, "d")])
    broken = batch.withColumn("v", F.when(F.col("k") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        merge_latest(broken, table, ["k"], ["at"], partition_by)
    assert {r.k: r.v for r in spark.table(table).collect()} == {1: "a", 2: "b", 3: "c"}
    for _ in range(2):
        merge_latest(batch, table, ["k"], ["at"], partition_by)
        assert {r.k: r.v for r in spark.table(table).collect()} == {1: "a", 2: "new", 3: "c", 4: "d"}
    drop_tables(spark, [table])
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith(table.lower())]


def test_a_table_write_that_fails_keeps_the_old_table(spark):
    write_table(_rows(spark, [(1, 1, "a")]), "replaced")
    with pytest.raises(Exception, match="lost"):
        write_table(spark.range(3).select(F.raise_error(F.lit("lost")).cast("int").alias("x")), "replaced")
    assert spark.table("replaced").count() == 1
    assert write_table(spark.range(3), "replaced").columns == ["id"]


def test_the_meter_job_reads_a_folder_of_files(spark, tmp_path):
    for i in (1, 2):
        (tmp_path / f"{i}.xml").write_text(CHANNEL.format(i))
    locations = spark.createDataFrame([("@Drop", f"file://{tmp_path}/")], "location string, base_uri string")
    for files in (str(tmp_path), location_files(spark, locations, "@DROP")):
        report = jobs.run_meter_job(spark, files, "folder", preview=None, fail_on_broken=True)
        assert {r.servicepointchannelid for r in report.result.collect()} == {"A:1", "A:2"}
        assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("folder_parsed")]
    (tmp_path / "3.xml").write_text("<Channels><Channel>")  # cut off on purpose
    report = jobs.run_meter_job(spark, str(tmp_path), "folder", preview=None, quarantine_table="folder_broken")
    assert report.rows["flat"] == 2 and spark.table("folder_broken").first().path.endswith("3.xml")
    with pytest.raises(ValueError, match="3.xml"):
        jobs.run_meter_job(spark, str(tmp_path), "folder", preview=None, fail_on_broken=True)


def test_a_record_too_large_for_one_value_ends_the_run(spark):
    docs = landing(spark, [(1, f"<catalog><book id='b1'><title>{'x' * 21_000_000}</title></book></catalog>")])
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        jobs.run_books_job(spark, docs, "large", preview=None)


def test_hours_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    from strata.plans.meter_reports import meter_hourly_usage

    landing(spark, [(8, CHANNEL.format(8))]).write.parquet(f"{tmp_path}/meter_docs.parquet")
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        hours = [(str(r.hour_start), r.total_kwh) for r in meter_hourly_usage(spark, str(tmp_path)).orderBy("hour_start").collect()]
    assert hours == [("2026-03-08 00:00:00", 1.5), ("2026-03-08 01:00:00", 0.5)]
