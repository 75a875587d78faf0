"""The destination table on disk through both versions, and the outbox."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from conftest import data_dir, operations
from wayfarer.plans import gold, jobs, recommend, tasks
from wayfarer.schemas import ATTRACTION_COLUMNS, SPOT_MEASURES, SPOTS_V2_DDL
from wayfarer.session import job_folder
from wayfarer.sources.table_store import VersionedTable
from wayfarer.sources.tables import scan, table_path


# The stand-in model runs on executors, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stand_in_model(prompt: str) -> str:
    """A stand-in model made up for the test: names the first option."""
    first = json.loads(prompt[prompt.index("["):])[0]
    return f"Visit {first.get('city')}."


def assert_took_measures(table, source, measures):
    """Every key of the source is in the table, with the measures of one of its source rows."""
    offered, held = {}, {}
    for rows, found in ((source, offered), (table, held)):
        for r in rows.collect():
            found.setdefault((r.city, r.airport), set()).add(tuple(r[m] for m in measures))
    assert offered and offered.keys() <= held.keys()
    for key, values in offered.items():
        assert len(held[key]) == 1 and held[key] <= values


def test_refresh_evolve_refresh_and_notify(spark):
    source_dir = data_dir("sf0.01")
    table = VersionedTable(spark, job_folder(spark, "e2e_spots"))
    table.adopt(table_path(source_dir, "gold_spots"), scan(spark, source_dir, "gold_spots").schema)
    v1_source = jobs.harmonized_vacation_spots(spark, source_dir)
    v2_source = jobs.harmonized_vacation_spots_v2(spark, source_dir)
    workspace = job_folder(spark, "e2e_run")

    first = tasks.run_daily_graph(table, v1_source, workspace, "me@example.com",
                                  stand_in_model, run_key="day-1").first()
    refreshed = table.read()
    assert_took_measures(refreshed, v1_source, SPOT_MEASURES)

    gold.evolve_table(table, SPOTS_V2_DDL)
    second = tasks.run_daily_graph(
        table, v2_source, workspace, "me@example.com", stand_in_model, run_key="day-2",
        ddl=SPOTS_V2_DDL, spot_filter=recommend.suitable_spots_with_attractions).first()
    assert_took_measures(table.read(), v2_source, [*SPOT_MEASURES, *ATTRACTION_COLUMNS])

    outbox = tasks.outbox(spark, workspace)
    assert sorted(r.run_key for r in outbox.collect()) == ["day-1", "day-2"]
    for row, spots in ((first, recommend.suitable_spots(refreshed)),
                       (second, recommend.suitable_spots_with_attractions(table.read()))):
        expected_status = "recommended" if spots.count() else "no_results"
        assert row.status == expected_status
        if expected_status == "recommended":
            assert row.body.startswith("Visit ")
    assert operations(table) == [
        "adopt", "refresh", "evolve", "refresh"]


def test_scheduled_runs_build_on_the_run_before(spark):
    source_dir = data_dir("sf0.001")
    location, workspace = job_folder(spark, "lasting_spots"), job_folder(spark, "lasting_run")

    def run(job, key):
        return job(spark, source_dir, "me@example.com", stand_in_model, key, location=location,
                   workspace=workspace).count()

    for key in ("day-1", "day-1", "day-2"):  # the second run repeats the first
        assert run(jobs.daily_task_graph, key) == 1
    assert run(jobs.daily_task_graph_v2, "day-3") == 1

    table = VersionedTable(spark, location)
    assert operations(table) == [
        "adopt", "refresh", "refresh", "refresh", "evolve", "refresh"]
    assert set(ATTRACTION_COLUMNS) <= set(table.read().columns)
    outbox = tasks.outbox(spark, workspace)
    assert sorted(r.run_key for r in outbox.collect()) == ["day-1", "day-2", "day-3"]
