"""Source scans, schema checks, previews and plan shapes."""

from __future__ import annotations

import pathlib
import shutil

import pytest

from conftest import data_dir
from wayfarer.plans import gold, jobs
from wayfarer.schemas import SOURCE_DDL, SPOTS_V1_DDL, struct
from wayfarer.session import job_folder
from wayfarer.sources.tables import SchemaMismatch, check_schema, scan


def test_scan_returns_declared_columns_and_all_rows(spark):
    source_dir = data_dir("odd")
    df = scan(spark, source_dir, "flight_status")
    assert df.schema == struct(SOURCE_DDL["flight_status"])
    raw = spark.read.parquet(f"{source_dir}/flight_status.parquet")
    assert df.count() == raw.count()
    assert df.exceptAll(raw.select(*df.columns)).count() == 0


def test_schema_check_refuses_missing_and_retyped_columns(spark):
    declared = struct("a bigint, b string")
    check_schema(struct("a bigint, b string, c double"), declared)
    with pytest.raises(SchemaMismatch):
        check_schema(struct("a bigint"), declared)
    with pytest.raises(SchemaMismatch):
        check_schema(struct("a int, b string"), declared)


def test_scan_refuses_a_table_with_other_types(spark):
    folder = job_folder(spark, "bad_table")
    spark.createDataFrame([(1, "x")], "status_id int, carrier_code string").write.parquet(
        f"{folder}/flight_status.parquet")
    with pytest.raises(SchemaMismatch):
        scan(spark, folder, "flight_status")


@pytest.mark.parametrize("first_lacks", [True, False])
def test_scan_refuses_one_deviating_file_of_many(spark, first_lacks):
    folder = job_folder(spark, "one bad file")
    path = f"{folder}/geo_index.parquet"
    whole = "geo_id string, geo_name string, level string"
    for _ in range(3):
        spark.createDataFrame([("a", "A", "City")], whole).coalesce(1).write.mode("append").parquet(path)
    assert scan(spark, folder, "geo_index").count() == 3
    (spark.createDataFrame([("b", "B")], "geo_id string, geo_name string").coalesce(1)
     .write.parquet(f"{folder}/lacking"))
    lacking = next(pathlib.Path(f"{folder}/lacking".removeprefix("file:")).glob("part-*"))
    place = pathlib.Path(path.removeprefix("file:")) / f"part-{0 if first_lacks else 9}-lacking.parquet"
    shutil.copy(lacking, place)
    with pytest.raises(SchemaMismatch, match="missing column level"):
        scan(spark, folder, "geo_index")


def test_preview_count_and_membership(spark):
    source_dir = data_dir("sf0.001")
    preview = jobs.source_preview(spark, source_dir)
    table = scan(spark, source_dir, "flight_schedules")
    assert preview.count() == min(100, table.count())
    assert preview.exceptAll(table).count() == 0
    assert jobs.source_preview(spark, source_dir, n=10**7).count() == table.count()


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_home_filter_reaches_both_scans(spark):
    source_dir = data_dir("sf0.01")
    home = jobs.home_config_load(spark, source_dir).first().airport
    plan = _plan(jobs.flights_from_home(spark, source_dir))
    assert f"EqualTo(departure_airport,{home})" in plan
    assert f"EqualTo(departure_iata_airport_code,{home})" in plan


def test_emissions_scan_reads_only_used_columns(spark):
    plan = _plan(jobs.flight_emissions(spark, data_dir("sf0.01")))
    assert ("ReadSchema: struct<departure_airport:string,arrival_airport:string,seats:bigint,"
            "estimated_co2_total_tonnes:double>") in plan


def test_weekly_co2_scan_prunes_and_pushes_filters(spark):
    plan = _plan(jobs.route_carbon_trend(spark, data_dir("sf0.01")))
    assert ("ReadSchema: struct<departure_date:date,departure_airport:string,"
            "arrival_airport:string,seats:bigint,estimated_co2_total_tonnes:double>") in plan
    assert "IsNotNull(departure_date)" in plan and "Not(EqualTo(seats,0))" in plan
    # The weekly means are combined map-side before the first shuffle.
    assert "partial_avg" in plan and "partial_count" in plan


def test_refresh_plan_has_no_python_or_cartesian_step(spark):
    source_dir = data_dir("sf0.01")
    merged = gold.merged_spots(scan(spark, source_dir, "gold_spots"),
                               jobs.harmonized_vacation_spots(spark, source_dir),
                               struct(SPOTS_V1_DDL))
    plan = _plan(merged)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_measured_broadcast_hints_only_proven_small_sides(spark):
    from wayfarer.operators.lookup import measured_broadcast
    big = spark.range(5000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = big.join(measured_broadcast(small), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert sorted(r.k for r in hinted.collect()) == [1, 2]
        unhinted = big.join(measured_broadcast(small, limit_bytes=10), "k")
        assert "SortMergeJoin" in _plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_command_line_runs_a_job_into_a_new_path(spark, tmp_path):
    from wayfarer.__main__ import job_names, main
    assert "flight_emissions" in job_names() and "vacation_spots_refresh" in job_names()
    source_dir = data_dir("sf0.001")
    out = str(tmp_path / "emissions")
    assert main(["flight_emissions", source_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.flight_emissions(spark, source_dir).count()
    assert main(["task_run_outcomes", source_dir, "--show", "3"]) == 0
