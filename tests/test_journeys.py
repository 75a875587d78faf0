"""Connections, travel weeks and the comparison of two versions against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, operations
from wayfarer.plans import jobs, recommend
from wayfarer.session import job_folder
from wayfarer.sources.table_store import VersionedTable

LEGS = "departure_airport string, arrival_airport string, seats bigint, estimated_co2_total_tonnes double"


def cheapest(legs, start):
    """The lowest sum, and the changing place if any, of every way from ``start``."""
    best = {}
    for a, b, kg in legs:
        if a == start and b != start:
            best[b] = min(best.get(b, (math.inf, "")), (kg, ""))
            for c, d, more in legs:
                if c == b and d not in (start, b):
                    best[d] = min(best.get(d, (math.inf, "")), (kg + more, b))
    return sorted((x, via or None, kg) for x, (kg, via) in best.items())


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_connections_equal_a_search_of_all_ways(spark, name):
    source_dir = data_dir(name)
    legs = [(r[0].upper(), r[1].upper(), r[2]) for r in jobs.flight_emissions(spark, source_dir).collect()
            if r[0] and r[1] and r[2] is not None and 0 < r[2] < math.inf]
    home = jobs.home_config_load(spark, source_dir).first().airport.upper()
    found = jobs.greenest_connections(spark, source_dir)
    wanted = cheapest(legs, home)
    assert wanted
    assert_same_rows(found.drop("arrival_city"), found.drop("arrival_city").columns, wanted)
    cities = {r.iata: r.city for r in jobs.airport_city_lookup(spark, source_dir).collect()}
    assert all(r.arrival_city == cities.get(r.airport) for r in found.collect())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_weeks_equal_each_week_on_its_own(spark, name):
    source_dir = data_dir(name)
    found = jobs.suitable_travel_weeks(spark, source_dir)
    days = sorted(r[0] for r in jobs.scan(spark, source_dir, "forecast_day").where("country = 'US'")
                  .select("date_valid_std").distinct().collect() if r[0])
    spots = jobs.harmonized_vacation_spots(spark, source_dir).select(
        "city", "airport", "geo_id", "co2_emissions_kg_per_person", "punctual_pct").collect()
    wanted = []
    for start in (d for d in days if d + dt.timedelta(6) <= days[-1]):
        weather = {r.geo_id: r for r in jobs.city_weather_window(
            spark, source_dir, start, start + dt.timedelta(6)).collect()}
        for spot in spots:
            week = weather.get(spot.geo_id)
            if (week and (spot.punctual_pct or 0) >= 50 and (week.avg_temperature_air_f or 0) >= 70):
                wanted.append((start, *spot, *week[3:]))
    assert_same_rows(found, found.columns, wanted)
    assert wanted or name == "odd"


def test_versions_are_compared_in_either_order(spark):
    source_dir = data_dir("sf0.01")
    v1 = recommend.suitable_spots(jobs.vacation_spots_refresh(spark, source_dir)).collect()
    v2 = jobs.suitable_spots_attractions(spark, source_dir).collect()
    prod, dev = ({(r.city, r.airport) for r in rows} for rows in (v1, v2))
    wanted = [(*key, key in prod, key in dev) for key in prod | dev]
    for dev_first in (False, True):
        places = [job_folder(spark, env) for env in ("prod", "dev")]
        found = jobs.release_comparison(spark, source_dir, *places, dev_first=dev_first)
        assert_same_rows(found, ["city", "airport", "in_prod", "in_dev"], wanted)
        tables = [VersionedTable(spark, place) for place in places]
        assert [operations(t) for t in tables] == [["adopt", "refresh"], ["adopt", "evolve", "refresh"]]
        assert [len(t.read().columns) for t in tables] == [8, 11]


def test_offers_of_null_cities_are_one(spark):
    a = spark.createDataFrame([(None, "X"), (None, "X"), ("A", "Y")], "city string, airport string")
    found = recommend.offered_by({"first": a, "second": a.where(F.col("city").isNull())})
    assert sorted(map(tuple, found.collect()), key=repr) == [("A", "Y", True, False), (None, "X", True, True)]
