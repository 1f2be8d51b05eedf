"""The stage table with interval-set subtrees on every row."""

import pyarrow.parquet as pq

from conftest import landing
from strata.plans import jobs

READINGS = "".join(f'<Reading VALUE="{i / 100}" STATUSREF="3"/>' for i in range(90))
FILE = f"""<Channels><Channel StartDate="2026-03-06T00:00:00-08:00" TimeZone="US_West"><ContiguousIntervalSets>
<ContiguousIntervalSet NumberOfReadings="90"><TimePeriod StartTime="2026-03-06T00:00:00-08:00" EndTime="2026-03-07T00:00:00-08:00"/>
<Readings>{READINGS}</Readings></ContiguousIntervalSet></ContiguousIntervalSets></Channel></Channels>"""


def test_subtrees_are_on_every_row_but_stored_once(spark):
    report = jobs.run_meter_job(
        spark, landing(spark, [(1, FILE), (2, FILE)]), "stage_stored", preview=None, stage_subtrees=True, layers=("stage",)
    )
    stage = spark.table(report.tables["stage"])
    found = stage.selectExpr(
        """variant_get(contig_interval_sets, '$.ContiguousIntervalSet.Readings.Reading[89]["@VALUE"]', 'string') AS outer""",
        """variant_get(contig_interval_set, '$.Readings.Reading[89]["@VALUE"]', 'string') AS inner""",
    )
    assert [tuple(r) for r in found.collect()] == [("0.89", "0.89")] * 180
    for file in stage.inputFiles():
        parts = pq.ParquetFile(file.removeprefix("file:")).metadata
        if not parts.num_rows:
            continue
        columns = {parts.row_group(0).column(i).path_in_schema for i in range(parts.num_columns)}
        assert {c for c in columns if c.startswith("contig_interval_set.")} == {"contig_interval_set.value", "contig_interval_set.metadata"}


def test_raw_and_flat_values_are_stored_whole(spark):
    report = jobs.run_meter_job(spark, landing(spark, [(1, FILE)]), "layers_stored", preview=None, drop_intermediates=False)
    for layer, column in (("raw", "channels_channel"), ("flat", "reading")):
        for file in spark.table(report.tables[layer]).inputFiles():
            parts = pq.ParquetFile(file.removeprefix("file:")).metadata
            columns = {parts.schema.column(i).path for i in range(len(parts.schema))}
            assert {c for c in columns if c.startswith(f"{column}.")} == {f"{column}.value", f"{column}.metadata"}
