"""Daily usage kept by a stream, batch by batch, against the batch job over the same files."""

from conftest import landing

from strata.plans.meter_reports import meter_daily_usage
from strata.streaming.jobs import daily_usage_batch


def test_a_correction_without_readings_empties_its_day(spark, tmp_path):
    def file(day, readings):
        return (
            f"<Channels><Channel StartDate='2026-03-0{day}T00:00:00'><ChannelID ServicePointChannelID='A:1'/><ContiguousIntervalSets>"
            f"<ContiguousIntervalSet><Readings>{readings}</Readings></ContiguousIntervalSet></ContiguousIntervalSets></Channel></Channels>"
        )

    batches = [[(1, file(1, "<Reading VALUE='2'/>")), (2, file(2, "<Reading VALUE='3'/>"))], [(3, file(1, ""))], [(4, file(3, ""))]]
    for number, rows in enumerate(batches):
        daily_usage_batch(landing(spark, rows), number, "stream_latest", "stream_usage")
    landing(spark, sum(batches, [])).write.parquet(f"{tmp_path}/meter_docs.parquet")
    batch = meter_daily_usage(spark, str(tmp_path))
    assert sorted(map(tuple, spark.table("stream_usage").select(batch.columns).collect())) == sorted(map(tuple, batch.collect())) != []
    assert spark.table("stream_usage").count() == 1
