"""The merge source of the destination table, its reports, and run reports on worked cases."""

from __future__ import annotations

import datetime as dt

from wayfarer.plans import gold, recommend, runs
from wayfarer.schemas import SPOTS_V1_DDL, SPOTS_V2_DDL

ROUTE_DDL = ("departure_airport string, arrival_airport string, arrival_city string, "
             "co2_emissions_kg_per_person double, punctual_pct double")
WEATHER_DDL = ("geo_id string, geo_name string, total_population double, "
               "avg_temperature_air_f double, avg_relative_humidity_pct double, "
               "avg_cloud_cover_pct double, precipitation_probability_pct double")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def merge_source(spark):
    """Two cities are called Springfield, so the route there has two source rows."""
    routes = spark.createDataFrame(
        [("SFO", "SPI", "Springfield", 90.0, 80.0), ("SFO", "SLE", "Salem", 50.0, 40.0),
         ("SFO", "XXX", "springfield", 1.0, 1.0), ("SFO", "ZZZ", None, 1.0, 1.0)], ROUTE_DDL)
    weather = spark.createDataFrame(
        [("c1", "Springfield", 150000.0, 70.0, 1.0, 2.0, 3.0),
         ("c2", "Springfield", 170000.0, 75.0, 1.0, 2.0, 3.0),
         ("c3", "Salem", 120000.0, 60.0, None, 2.0, 3.0),
         ("c4", "Boise", 230000.0, 60.0, 1.0, 2.0, 3.0)], WEATHER_DDL)
    return gold.harmonized_spots(routes, weather)


def test_routes_meet_every_city_of_their_exact_name(spark):
    source = merge_source(spark)
    assert rows(source) == [
        ("Salem", "SLE", "c3", 120000.0, 50.0, 40.0, 60.0, None, 2.0, 3.0),
        ("Springfield", "SPI", "c1", 150000.0, 90.0, 80.0, 70.0, 1.0, 2.0, 3.0),
        ("Springfield", "SPI", "c2", 170000.0, 90.0, 80.0, 75.0, 1.0, 2.0, 3.0)]
    attractions = spark.createDataFrame(
        [("c2", 0, 2, 1)],
        "geo_id string, aquarium_cnt bigint, zoo_cnt bigint, korean_restaurant_cnt bigint")
    assert rows(gold.harmonized_spots_v2(source, attractions)) == [
        ("Springfield", "SPI", "c2", 170000.0, 90.0, 80.0, 75.0, 1.0, 2.0, 3.0, 0, 2, 1)]


def test_largest_namesake_is_chosen_and_reported(spark):
    source = merge_source(spark)
    assert [r.geo_id for r in gold.chosen_source_rows(source).orderBy("city").collect()] == [
        "c3", "c2"]
    assert rows(gold.duplicate_keys(source).select(
        "city", "airport", "source_rows", "chosen_geo_id")) == [("Springfield", "SPI", 2, "c2")]


def test_rows_that_the_source_misses_are_stale_with_every_copy(spark):
    unknown = (None,) * 6
    target = spark.createDataFrame(
        [("Salem", "SLE", *unknown), ("Boise", "BOI", *unknown), ("Boise", "BOI", *unknown),
         (None, "SLE", *unknown)], SPOTS_V1_DDL)
    assert rows(gold.stale_rows(target, merge_source(spark)).select("city", "airport")) == [
        ("Boise", "BOI"), ("Boise", "BOI"), (None, "SLE")]


def test_attractions_need_a_restaurant_and_a_zoo_or_aquarium(spark):
    counts = [(0, 1, 1), (1, 0, 2), (1, 1, 0), (0, 0, 3), (None, None, None), (None, 1, 1)]
    spots = spark.createDataFrame(
        [(str(i), "AAA", 1.0, 90.0, 80.0, 1.0, 1.0, 1.0, *c) for i, c in enumerate(counts)]
        + [("late", "AAA", 1.0, 10.0, 80.0, 1.0, 1.0, 1.0, 1, 1, 1)], SPOTS_V2_DDL)
    assert [city for city, *_ in rows(recommend.suitable_spots_with_attractions(spots))] == [
        "0", "1", "5"]


def test_run_reports(spark):
    noon = dt.datetime(2026, 7, 2, 12)
    hour = dt.timedelta(hours=1)
    log = spark.createDataFrame(
        [(1, "prod", "refresh", "SUCCEEDED", noon - 24 * hour),
         (2, "prod", "refresh", "SUCCEEDED", noon - 25 * hour),
         (3, "prod", "notify", "FAILED", noon), (4, "dev", "refresh", "SCHEDULED", noon + hour),
         (5, "prod", "notify", "FAILED", noon), (6, "prod", "notify", "FAILED", None)],
        "run_id bigint, database_name string, name string, state string, "
        "scheduled_time timestamp_ntz")
    assert [r.run_id for r in runs.recent_runs(log, noon).collect()] == [4, 5, 3, 1]
    assert [r.run_id for r in runs.recent_runs(log, noon, limit=2).collect()] == [4, 5]
    assert rows(runs.scheduled_runs(log, noon)) == [(3600, noon + hour, "refresh", "SCHEDULED")]
    assert rows(runs.run_outcomes(log)) == [
        ("dev", "refresh", "SCHEDULED", 1), ("prod", "notify", "FAILED", 3),
        ("prod", "refresh", "SUCCEEDED", 2)]
