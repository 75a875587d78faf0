"""The scheduled run: ordering, failure handling and at-most-once side effects."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from wayfarer.operators.completion import UNKNOWN, CallRecords, complete
from wayfarer.plans import jobs, tasks
from wayfarer.schemas import SPOTS_V1_DDL
from wayfarer.session import job_folder
from wayfarer.sources.table_store import VersionedTable
from wayfarer.sources.tables import SourceTables

# The counting services below run on executors, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counting_service(calls_dir: str, answer: str = "Go to Oslo."):
    """A stand-in model made up for the test: records each call and gives a fixed answer."""
    def service(prompt: str) -> str:
        open(os.path.join(calls_dir, uuid.uuid4().hex), "w").close()
        return answer
    return service


def failing_service(prompt: str) -> str:
    """A stand-in model made up for the test that is never reachable."""
    raise ConnectionError("model endpoint unreachable")


def test_complete_records_answers_and_errors(spark):
    prompts = spark.createDataFrame([("a",), (None,), ("b",)], "prompt string")
    ok = {r.prompt: (r.response, r.error) for r in complete(prompts, "prompt",
                                                             lambda p: p.upper()).collect()}
    assert ok == {"a": ("A", None), None: (None, None), "b": ("B", None)}
    bad = complete(prompts, "prompt", failing_service).where(F.col("prompt").isNotNull())
    assert all(r.response is None and "unreachable" in r.error for r in bad.collect())
    default = complete(prompts.limit(1), "prompt").first()
    assert default.response is None and default.error


def test_a_task_that_fails_after_its_call_does_not_call_again(spark):
    calls, records = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    prompts = spark.createDataFrame([(f"prompt {i}",) for i in range(5)] + [("prompt 1",)], "prompt string")

    def broken_off(service):
        """Made up for the test: the third call is made, but its task is lost before it ends."""
        def call(prompt):
            answer = service(prompt)
            if prompt == "prompt 2":
                raise KeyboardInterrupt
            return answer
        return call

    def run(service):
        found = complete(prompts.coalesce(1), "prompt", service, records=CallRecords(records))
        return sorted((r.prompt, r.response, r.error) for r in found.collect())

    service = counting_service(calls)
    with pytest.raises(Exception):
        run(broken_off(service))
    assert len(os.listdir(calls)) == 3
    wanted = [(f"prompt {i}", None if i == 2 else "Go to Oslo.", UNKNOWN if i == 2 else None)
              for i in (0, 1, 1, 2, 3, 4)]
    assert run(service) == wanted and run(service) == wanted
    assert len(os.listdir(calls)) == 5  # the lost call isn't repeated, nor are the others


def test_a_run_writes_only_its_own_part_of_the_outbox(spark):
    spots = _spots(spark, [("Oslo", "OSL", 1.0, 90.0, 80.0, 1.0, 1.0, 1.0)] * 2)
    workspace = job_folder(spark, "outbox_test")
    for key in ("2026-08-15", "a/b c=1", "2026-08-15"):
        row = tasks.notify(spots, workspace, key, "me@example.com", failing_service).first()
        assert row.spots_sent == 2
    rows = tasks.outbox(spark, workspace)
    assert sorted(r.run_key for r in rows.collect()) == ["2026-08-15", "a/b c=1"]
    assert len(rows.inputFiles()) == 2
    assert tasks.outbox(spark, f"{workspace}/none").count() == 0


def test_missed_days_are_made_up_for_and_resumed(spark, monkeypatch):
    source_dir, days = data_dir("sf0.01"), [dt.date(2026, 6, 5 + n) for n in range(3)]
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    location, workspace = job_folder(spark, "spots"), job_folder(spark, "catch_up")

    def run(to_date):
        found = jobs.missed_runs_catchup(spark, source_dir, days[0], to_date, "me@example.com",
                                         counting_service(calls), location, workspace)
        return sorted(map(tuple, found.collect()))

    monkeypatch.setattr(tasks, "notify", stopped_on(days[1], tasks.notify))
    with pytest.raises(InterruptedError):
        run(days[2])
    monkeypatch.undo()
    assert [r[0] for r in run(days[0])] == days[:1]  # finished before the stop
    found = run(days[2])
    assert run(days[2]) == found and [r[0] for r in found] == days

    # The same days one after the other, each over its own copy of the status rows.
    table = VersionedTable(spark, job_folder(spark, "spots"))
    table.adopt(f"{source_dir}/gold_spots.parquet", jobs.scan(spark, source_dir, "gold_spots").schema)
    before = table.read().count()
    for day, row in zip(days, found):
        status = job_folder(spark, "status")
        (jobs.scan(spark, source_dir, "flight_status")
         .where(F.col("ingested_at") < F.lit(f"{day} 00:00:00").cast("timestamp_ntz")).write.parquet(status))
        t = SourceTables(spark, source_dir, {"flight_status": status})
        after = jobs.gold.refresh_table(table, jobs._source_v1(t))
        suitable = after.where("punctual_pct >= 50 and avg_temperature_air_f >= 70").count()
        assert row == (day, after.count() - before, after.count(), suitable,
                       "recommended" if suitable else "no_results")
        before = after.count()
    assert tasks.outbox(spark, workspace).count() == 3
    assert len(os.listdir(calls)) == sum(r[4] == "recommended" for r in found)
    log = tasks.RunLog(spark, f"{workspace}/run_log").read()
    assert log.where("state = 'SUCCEEDED'").count() == 7 and log.where("state = 'FAILED'").count() == 1
    with pytest.raises(ValueError):
        jobs.missed_runs_catchup(spark, source_dir, dt.date(2026, 6, 1), days[0], None, None,
                                 location, workspace)


def stopped_on(day, notify):
    """``notify`` that is stopped on one day before it does anything."""
    def run(spots, workspace, run_key, *rest, **options):
        if run_key == day.isoformat():
            raise InterruptedError
        return notify(spots, workspace, run_key, *rest, **options)
    return run


def _spots(spark, rows):
    return spark.createDataFrame(rows, SPOTS_V1_DDL)


def test_model_called_once_per_run_and_row_appended_once(spark):
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    service = counting_service(calls)
    spots = _spots(spark, [("Oslo", "OSL", 1.0, 90.0, 80.0, 1.0, 1.0, 1.0)])
    workspace = job_folder(spark, "notify_test")
    first = tasks.notify(spots, workspace, "2026-08-15", "me@example.com", service).collect()
    second = tasks.notify(spots, workspace, "2026-08-15", "me@example.com", service).collect()
    assert len(os.listdir(calls)) == 1
    assert first == second and len(first) == 1
    assert first[0].status == "recommended" and first[0].body == "Go to Oslo."
    assert tasks.outbox(spark, workspace).count() == 1
    tasks.notify(spots, workspace, "2026-08-16", "me@example.com", service)
    assert tasks.outbox(spark, workspace).count() == 2


def test_no_results_skips_the_model(spark):
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spots = _spots(spark, [("Cold", "CLD", 1.0, 90.0, 10.0, 1.0, 1.0, 1.0)])
    row = tasks.notify(spots, job_folder(spark, "notify_test"), "k", "me@example.com",
                       counting_service(calls)).first()
    assert row.status == "no_results" and os.listdir(calls) == []


def test_model_failure_gives_model_unavailable(spark):
    spots = _spots(spark, [("Oslo", "OSL", 1.0, 90.0, 80.0, 1.0, 1.0, 1.0)])
    row = tasks.notify(spots, job_folder(spark, "notify_test"), "k", "me@example.com",
                       failing_service).first()
    assert row.status == "model_unavailable"


def test_failed_refresh_sends_nothing_and_is_logged(spark):
    source_dir = data_dir("sf0.001")
    table = VersionedTable(spark, job_folder(spark, "spots_test"))
    source = jobs.harmonized_vacation_spots(spark, source_dir).withColumn(
        "punctual_pct", F.raise_error(F.lit("source unreadable")).cast("double"))
    workspace = job_folder(spark, "daily_test")
    with pytest.raises(Exception):
        tasks.run_daily_graph(table, source, workspace, "me@example.com",
                              counting_service(tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    log = tasks.RunLog(spark, f"{workspace}/run_log").read().collect()
    assert [(r.name, r.state) for r in log] == [(tasks.REFRESH_TASK, "FAILED")]
    assert log[0].error_message and log[0].completed_time >= log[0].query_start_time
    assert not table.exists()
    with pytest.raises(Exception):
        spark.read.parquet(f"{workspace}/outbox").collect()


def test_daily_graph_refreshes_then_notifies(spark):
    source_dir = data_dir("sf0.01")
    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, job_folder(spark, "spots_test"))
    table.adopt(f"{source_dir}/gold_spots.parquet",
                jobs.scan(spark, source_dir, "gold_spots").schema)
    workspace = job_folder(spark, "daily_test")
    row = tasks.run_daily_graph(table, jobs.harmonized_vacation_spots(spark, source_dir),
                                workspace, "me@example.com", counting_service(calls),
                                run_key="2026-08-15").first()
    refreshed = table.read()
    expected = jobs.vacation_spots_refresh(spark, source_dir)
    assert_same_rows(refreshed, expected.columns, [tuple(r) for r in expected.collect()])
    suitable = refreshed.where("punctual_pct >= 50 and avg_temperature_air_f >= 70").count()
    assert row.status == ("recommended" if suitable else "no_results")
    assert len(os.listdir(calls)) == (1 if suitable else 0)
    log = tasks.RunLog(spark, f"{workspace}/run_log").read().orderBy("run_id").collect()
    assert [(r.name, r.state) for r in log] == [(tasks.REFRESH_TASK, "SUCCEEDED"),
                                               (tasks.NOTIFY_TASK, "SUCCEEDED")]
    assert log[0].completed_time <= log[1].query_start_time
