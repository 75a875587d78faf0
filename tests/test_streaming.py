"""Streams over files that keep landing equal the batch result, across restarts."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, operations
from wayfarer.plans import  runs
from wayfarer.schemas import struct
from wayfarer.session import job_folder
from wayfarer.sources.tables import scan
from wayfarer.streaming.running import RunningResult


def test_batches_write_only_what_they_change(spark):
    schema = struct("name string, n bigint")
    result = RunningResult(spark, job_folder(spark, "running_result"), schema, ["name"],
                           compact_every=3)
    assert result.read().collect() == []
    batches = [[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [], [(None, 5)]]
    for batch_id, rows in enumerate(batches):
        result.append(spark.createDataFrame(rows, schema), batch_id)
    result.append(spark.createDataFrame(batches[-1], schema), len(batches) - 1)  # replayed
    assert_same_rows(result.read(), ["name", "n"], [("a", 2), ("b", 1), (None, 5)])
    written = spark.read.parquet(result.changes_path).groupBy("batch_id").count()
    assert sorted(map(tuple, written.collect())) == [(0, 2), (1, 1), (2, 1), (4, 2)]
    assert len(operations(result.base)) == 1
