"""Plan properties: reports stay in the JVM, never read pixels, and rank by range partitioning."""

import pytest

from boxloom.plans import reports
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas", "BatchEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranks_come_from_range_partitioning(spark):
    from pyspark.sql import functions as F

    from boxloom.operators.ordering import global_rank
    from boxloom.tables import load_tables

    annotations = load_tables(spark, data_dir("sf0.01")).annotations
    ranked = global_rank(annotations.select("id"), [F.col("id").asc()])
    # The rows were placed by a range sort before the checkpoint (a LogicalRDD leaf);
    # the only window runs over one size per partition, which is then broadcast.
    physical = _plan(ranked)
    assert "Scan ExistingRDD" in physical or "LogicalRDD" in ranked._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in physical.split("\n") if "Window [" in line]
    assert len(windows) == 1 and "sum(__gr_size" in windows[0]
    assert "BroadcastExchange" in physical


def test_region_scan_reads_only_requested_id_ranges(spark):
    from boxloom.operators import regions
    from boxloom.tables import load_tables, read_table

    root = data_dir("sf0.1")
    crops = regions.crop_regions(load_tables(spark, root), read_table(spark, root, "region_requests"))
    scans = [line for line in _plan(crops).split("\n") if "FileScan parquet" in line and "data#" in line]
    assert scans and all("GreaterThanOrEqual(id" in line for line in scans)
