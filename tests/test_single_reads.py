"""Work that must not grow faster than the files: values carried along, files read again, uncompressed copies."""

import re

import pytest

from conftest import landing
from pyspark.sql import functions as F
from strata.operators.upsert import merge_latest
from strata.plans import meter
from strata.plans.jobs import run_meter_job
from strata.plans.layers import unique_name
from strata.streaming.jobs import daily_usage_batch
from test_stage_table import FILE


def test_readings_do_not_carry_their_whole_set(spark):
    found = meter.readings(meter.channels(meter.parse_meter(landing(spark, [(1, FILE)]))))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    carried = re.findall(r"Generate posexplode.*, \[([^\[\]]*)\], false, \[", plan)
    assert len(carried) == 3
    assert not [c for columns in carried for c in re.findall(r"(\w+)#", columns) if c in ("ch", "s")]


def test_a_usage_batch_reads_each_file_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(xml):
        read.add(1)
        return xml

    files = landing(spark, [(1, FILE), (2, FILE)]).withColumn("xml", counted.asNondeterministic()("xml"))
    name = unique_name("usage_once")
    daily_usage_batch(files, 0, f"{name}_latest", name)
    assert spark.table(name).count() == 0  # the channel has no id
    assert read.value == 2


def test_merges_keep_no_uncompressed_copy(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 1, "a", 1), (2, 1, "b", 2)], "k int, at int, v string, day int")
    monkeypatch.setattr(type(rows), "checkpoint", lambda *_, **__: pytest.fail("rows were copied as they are in memory"))
    name = unique_name("merged_in_columns")
    merge_latest(rows, name, ["k"], ["at"], "day")
    merge_latest(rows.where("k = 1").selectExpr("k", "at + 1 AS at", "'c' AS v", "day"), name, ["k"], ["at"], "day")
    assert sorted(tuple(r) for r in spark.table(name).select("k", "at", "v").collect()) == [(1, 2, "c"), (2, 1, "b")]


def test_the_meter_job_reads_each_file_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(xml):
        read.add(1)
        return xml

    files = landing(spark, [(1, FILE), (2, FILE)]).withColumn("xml", counted.asNondeterministic()("xml"))
    report = run_meter_job(files.sparkSession, files, unique_name("job_once"), preview=None)
    assert report.rows == {"raw": 2, "flat": 2, "stage": 180}
    assert read.value == 2


def test_a_declaration_is_cut_off_once(spark):
    plan = meter.parse_meter(landing(spark, [(1, FILE)]))._jdf.queryExecution().optimizedPlan().toString()
    parse = [line for line in plan.splitlines() if "Generate inline" in line]
    assert len(parse) == 1 and "<!DOCTYPE" not in parse[0]
