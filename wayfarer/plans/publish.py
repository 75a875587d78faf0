"""Publish the silver datasets as named, unmaterialized views.

Each view is registered with its declared column names, after every view it
reads, and later views are built from earlier ones through ``spark.table``;
Catalyst inlines them into one plan per query. Publishing again replaces the
views.

Views follow their sources. The home airport is looked up in the staged home file
whenever ``flights_from_home`` is read: that view is stored as SQL text, which Spark
analyses anew at each use. ``read_view`` also lists the files of all source tables
again. So a changed home file or new source files need no new publication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans import flights, gold, places
from wayfarer.sources.staged import home_airport_query
from wayfarer.sources.table_store import VersionedTable
from wayfarer.sources.tables import SourceTables

Builder = Callable[[SparkSession, SourceTables], DataFrame | str]
# Routes from everywhere, which ``flights_from_home`` is cut from.
ROUTES_VIEW = "flights_all_origins"
ROUTE_COLUMNS = ["departure_airport", "arrival_airport", "arrival_city",
                 "co2_emissions_kg_per_person", "punctual_pct"]


def _all_routes(spark: SparkSession, t: SourceTables) -> DataFrame:
    return flights.routes_with_both_figures(
        spark.table("flight_emissions"), spark.table("flight_punctuality"),
        flights.staged_airport_lookup(t.stage_files))


def _flights_from_home(spark: SparkSession, t: SourceTables) -> str:
    """Routes from the airport that the staged home file names when the view is read.

    The subquery stands for one value, which is pushed into both flight scans.
    """
    publish(spark, ROUTES_VIEW, _all_routes(spark, t), ROUTE_COLUMNS)
    home = home_airport_query(t.path("stage_files"))
    return f"select * from {ROUTES_VIEW} where departure_airport = ({home})"


# (view name, declared columns, builder), in dependency order.
SILVER_VIEWS: list[tuple[str, list[str], Builder]] = [
    ("flight_emissions",
     ["departure_airport", "arrival_airport", "co2_emissions_kg_per_person"],
     lambda spark, t: flights.flight_emissions(t.flight_schedules)),
    ("flight_punctuality",
     ["departure_iata_airport_code", "arrival_iata_airport_code", "punctual_pct"],
     lambda spark, t: flights.flight_punctuality(t.flight_status)),
    ("flights_from_home", ROUTE_COLUMNS, _flights_from_home),
    ("weather_forecast",
     ["postal_code", "avg_temperature_air_f", "avg_relative_humidity_pct",
      "avg_cloud_cover_pct", "precipitation_probability_pct"],
     lambda spark, t: places.weather_forecast(t.forecast_day)),
    ("major_us_cities",
     ["geo_id", "geo_name", "total_population"],
     lambda spark, t: places.major_us_cities(t.timeseries, t.geo_index, t.geo_relationships)),
    ("zip_codes_in_city",
     ["city_geo_id", "city_geo_name", "zip_geo_id", "zip_geo_name"],
     lambda spark, t: places.zip_codes_in_city(t.geo_relationships)),
    ("weather_joined_with_major_cities",
     ["geo_id", "geo_name", "total_population", "avg_temperature_air_f",
      "avg_relative_humidity_pct", "avg_cloud_cover_pct", "precipitation_probability_pct"],
     lambda spark, t: places.city_weather(spark.table("major_us_cities"),
                                          spark.table("zip_codes_in_city"),
                                          spark.table("weather_forecast"))),
    ("attractions",
     ["geo_id", "geo_name", "aquarium_cnt", "zoo_cnt", "korean_restaurant_cnt"],
     lambda spark, t: places.city_attractions(t.poi, t.poi_addresses, t.addresses,
                                              spark.table("major_us_cities"))),
]


def publish(spark: SparkSession, name: str, source: DataFrame | str,
            columns: list[str]) -> DataFrame:
    """Create or replace the lazy view ``name`` over ``source`` with declared column names.

    The view is not materialized; a later view built from ``spark.table(name)``
    reads through it. A ``source`` given as SQL text is analysed anew at each use.
    """
    if isinstance(source, str):
        spark.sql(f"create or replace temporary view {name} ({', '.join(columns)}) as {source}")
    else:
        source.toDF(*columns).createOrReplaceTempView(name)
    return spark.table(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """The published view ``name`` over the source files that there are now."""
    for stored in (ROUTES_VIEW, name):
        spark.catalog.refreshTable(stored)
    return spark.table(name)


def refresh_from_views(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Upsert the destination table from the published views; returns the committed table."""
    source = gold.harmonized_spots(read_view(spark, "flights_from_home"),
                                   read_view(spark, "weather_joined_with_major_cities"))
    return gold.refresh_table(table, source)


def publish_silver_views(spark: SparkSession, tables: SourceTables) -> DataFrame:
    """Register the silver views and return ``(view_name, position, column_name)`` rows
    read back from the registered views."""
    for name, columns, build in SILVER_VIEWS:
        publish(spark, name, build(spark, tables), columns)
    rows = [(name, position, column)
            for name, _, _ in SILVER_VIEWS
            for position, column in enumerate(spark.table(name).columns, start=1)]
    return spark.createDataFrame(rows, "view_name string, position bigint, column_name string")
