import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The odd-rows copy of the landing tables (nulls, repeats, broken files)."""
    root = Path(os.environ["TEST_DATA_DIR"])
    odd = root / "odd"
    return str(odd if odd.exists() else root / "sf0.001")


def landing(spark, rows):
    """A landing table built from (doc_id, xml) pairs; arrival follows doc id."""
    from datetime import datetime, timedelta

    data = [
        (doc_id, "@TEST", f"f{doc_id}.xml", datetime(2026, 3, 1) + timedelta(hours=doc_id), xml)
        for doc_id, xml in rows
    ]
    return spark.createDataFrame(data, "doc_id bigint, location string, path string, arrived_at timestamp_ntz, xml string")
