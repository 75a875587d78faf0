"""One job per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the source tables as ``<name>.parquet``. Jobs that write
(the destination table, the raw layer, the outbox) write below the session's
shared checkpoint folder, in a fresh folder per run, and return the written
table read back lazily. Every job's plan reads the whole source tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.completion import complete
from wayfarer.operators.lookup import measured_broadcast
from wayfarer.plans import flights, gold, places, publish, recommend, reliability, runs, tasks
from wayfarer.schemas import ATTRACTION_COLUMNS, SPOTS_V1_DDL, SPOTS_V2_DDL, struct
from wayfarer.session import job_folder
from wayfarer.sources.cleaning import CleanedTables
from wayfarer.sources.staged import (
    MAIN_AIRPORT_LIST_PATH,
    POSITION_FIELDS,
    airport_directory,
    home_airport,
    home_config,
    land_files,
)
from wayfarer.sources.table_store import VersionedTable
from wayfarer.sources.tables import SourceTables, preview, scan, table_path


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _lookup(t: SourceTables) -> DataFrame:
    return flights.staged_airport_lookup(t.stage_files)


# --- sources ---------------------------------------------------------------

def source_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight status table under its declared, checked schema."""
    return scan(spark, source_dir, "flight_status")


def source_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of the flight schedules."""
    return preview(scan(spark, source_dir, "flight_schedules"), n)


def home_config_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_config(_tables(spark, source_dir).stage_files)


def airport_directory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return airport_directory(_tables(spark, source_dir).stage_files)


def airport_city_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lookup(_tables(spark, source_dir))


def airport_list_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.airport_list_conflicts(airport_directory(_tables(spark, source_dir).stage_files))


def raw_file_landing(spark: SparkSession, source_dir: str, location: str | None = None,
                     paths: list[str] | None = None) -> DataFrame:
    """Land staged files into the raw-layer table at ``location``, one row per file name.

    Landing commits a new table version in which the landed rows replace
    earlier rows of the same file names, so a repeated load leaves one row per
    file.
    """
    location = location or job_folder(spark, "raw_files")
    rows = land_files(_tables(spark, source_dir).stage_files, paths or [MAIN_AIRPORT_LIST_PATH])
    return VersionedTable(spark, location).replace_rows(rows, ["file_name"], "land")


def silver_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.publish_silver_views(spark, _tables(spark, source_dir))


# --- flights ---------------------------------------------------------------

def flight_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.flight_emissions(_tables(spark, source_dir).flight_schedules)


def flight_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.flight_punctuality(_tables(spark, source_dir).flight_status)


def flights_from_home(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return flights.flights_from_home(t.flight_schedules, t.flight_status, _lookup(t),
                                     home_airport(t.stage_files))


def greenest_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest-CO2 way from home to every other airport, direct or with one change."""
    t = _tables(spark, source_dir)
    return flights.greenest_connections(t.flight_schedules, _lookup(t), home_airport(t.stage_files))


def flights_all_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return flights.flights_all_origins(t.flight_schedules, t.flight_status, _lookup(t))


def unresolved_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.unresolved_arrivals(flights_from_home(spark, source_dir))


def home_routes_one_source(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return flights.routes_in_one_source(t.flight_schedules, t.flight_status,
                                        home_airport(t.stage_files))


def status_with_arrival_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return flights.status_with_arrival_city(t.flight_status, _lookup(t))


def punctuality_by_carrier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.punctuality_by_carrier_month(_tables(spark, source_dir).flight_status)


def route_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.route_arrival_delay(_tables(spark, source_dir).flight_status)


def route_delay_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.route_delay_by_hour(_tables(spark, source_dir).flight_status)


def route_carbon_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.route_carbon_trend(_tables(spark, source_dir).flight_schedules)


def route_co2_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.route_co2_quantiles(_tables(spark, source_dir).flight_schedules)


def distinct_flights_per_route_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights.distinct_flights_per_route(_tables(spark, source_dir).flight_status)


def punctuality_rule_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How punctual routes were in the week after they passed or failed the 50 percent rule."""
    return reliability.rule_backtest(_tables(spark, source_dir).flight_status)


def punctual_arrival_prediction(spark: SparkSession, source_dir: str, split_date: dt.date) -> DataFrame:
    """The chance of a punctual arrival for each flight from ``split_date`` on."""
    return reliability.punctual_chances(_tables(spark, source_dir).flight_status, split_date)


# --- places ----------------------------------------------------------------

def weather_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.weather_forecast(_tables(spark, source_dir).forecast_day)


def weather_forecast_window(spark: SparkSession, source_dir: str,
                            from_date: dt.date | None = None,
                            to_date: dt.date | None = None) -> DataFrame:
    """Postal-code means over forecast days in ``[from_date, to_date]``; open ends are unbounded."""
    return places.weather_forecast(_tables(spark, source_dir).forecast_day, from_date, to_date)


def _major(t: SourceTables) -> DataFrame:
    return places.major_us_cities(t.timeseries, t.geo_index, t.geo_relationships)


def _measured_major(t: SourceTables) -> DataFrame:
    """Major cities materialized once per job and broadcast when proven small.

    They are the selective side of the joins with zips and addresses, so a
    broadcast keeps those larger tables from being shuffled for the join.
    """
    return t.derived("measured_major", lambda: measured_broadcast(_major(t)))


def major_us_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.largest_first(_major(_tables(spark, source_dir)))


def zip_codes_in_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.zip_codes_in_city(_tables(spark, source_dir).geo_relationships).orderBy(
        "city_geo_id")


def _city_weather(t: SourceTables, from_date: dt.date | None = None,
                  to_date: dt.date | None = None) -> DataFrame:
    return places.city_weather(_measured_major(t), places.zip_codes_in_city(t.geo_relationships),
                               places.weather_forecast(t.forecast_day, from_date, to_date))


def city_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _city_weather(_tables(spark, source_dir))


def city_weather_window(spark: SparkSession, source_dir: str,
                        from_date: dt.date | None = None,
                        to_date: dt.date | None = None) -> DataFrame:
    return _city_weather(_tables(spark, source_dir), from_date, to_date)


def city_weather_population_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return places.city_weather_population_weighted(
        _measured_major(t), places.zip_codes_in_city(t.geo_relationships),
        places.weather_forecast(t.forecast_day), places.zip_populations(t.timeseries, t.geo_index))


def city_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return places.city_weather_daily(_measured_major(t),
                                     places.zip_codes_in_city(t.geo_relationships),
                                     places.zip_day_weather(t.forecast_day))


def _attractions(t: SourceTables) -> DataFrame:
    return places.city_attractions(t.poi, t.poi_addresses, t.addresses, _measured_major(t))


def city_attractions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attractions(_tables(spark, source_dir))


def city_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return places.city_category_counts(t.poi, t.poi_addresses, t.addresses, _measured_major(t))


def shared_zip_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.shared_zip_codes(
        places.zip_codes_in_city(_tables(spark, source_dir).geo_relationships))


def major_cities_missing_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return places.largest_first(places.cities_missing_weather(_measured_major(t),
                                                              _city_weather(t)))


def geo_hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.places_under(_tables(spark, source_dir).geo_relationships)


# --- destination table -----------------------------------------------------

def _home_routes(t: SourceTables) -> DataFrame:
    return flights.flights_from_home(t.flight_schedules, t.flight_status, _lookup(t),
                                     home_airport(t.stage_files))


def _source_v1(t: SourceTables) -> DataFrame:
    return gold.harmonized_spots(_home_routes(t), _city_weather(t))


def _source_v2(t: SourceTables) -> DataFrame:
    return gold.harmonized_spots_v2(_source_v1(t), _attractions(t))


def harmonized_vacation_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_v1(_tables(spark, source_dir))


def harmonized_vacation_spots_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source_v2(_tables(spark, source_dir))


def existing_spots(spark: SparkSession, source_dir: str,
                    location: str | None = None) -> VersionedTable:
    """The destination table at ``location``, or a new one for this run.

    Where none exists yet, the stored destination table becomes its first version
    (registered in place, not copied).
    """
    table = VersionedTable(spark, location or job_folder(spark, "vacation_spots"))
    if not table.exists():
        scan(spark, source_dir, "gold_spots")
        table.adopt(table_path(source_dir, "gold_spots"), struct(SPOTS_V1_DDL))
    return table


def vacation_spots_refresh(spark: SparkSession, source_dir: str,
                           location: str | None = None) -> DataFrame:
    """The destination table at ``location`` after one refresh from the merge source.

    The next refresh of the same ``location`` builds on this one.
    """
    table = existing_spots(spark, source_dir, location)
    return gold.refresh_table(table, _source_v1(_tables(spark, source_dir)), SPOTS_V1_DDL)


def vacation_spots_refresh_v2(spark: SparkSession, source_dir: str,
                              location: str | None = None) -> DataFrame:
    """The destination table evolved to the second schema and refreshed with attraction counts."""
    table = existing_spots(spark, source_dir, location)
    gold.evolve_table(table, SPOTS_V2_DDL)
    return gold.refresh_table(table, _source_v2(_tables(spark, source_dir)), SPOTS_V2_DDL)


def vacation_spots_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First build of the destination table when none exists."""
    table = VersionedTable(spark, job_folder(spark, "vacation_spots"))
    return gold.refresh_table(table, _source_v1(_tables(spark, source_dir)), SPOTS_V1_DDL)


def gold_schema_evolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The destination table with the attraction count columns appended."""
    table = existing_spots(spark, source_dir)
    return gold.evolve_table(table, SPOTS_V2_DDL)


def spots_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return gold.audit(t.gold_spots, _source_v1(t))


def release_comparison(spark: SparkSession, source_dir: str, prod_location: str | None = None,
                       dev_location: str | None = None, dev_first: bool = False) -> DataFrame:
    """What the current version and the attractions version would each recommend.

    Production refreshes its destination table as now, development its own with attraction
    counts. Each starts as the stored table unless there is one at its location. One row
    per destination that either offers, with ``in_prod`` and ``in_dev``.
    """
    environments = {
        "in_prod": (vacation_spots_refresh, prod_location, recommend.suitable_spots),
        "in_dev": (vacation_spots_refresh_v2, dev_location, recommend.suitable_spots_with_attractions)}
    order = sorted(environments, reverse=not dev_first)
    offers = {name: offered(refresh(spark, source_dir, location))
              for name in order for refresh, location, offered in [environments[name]]}
    return recommend.offered_by({name: offers[name] for name in environments})


def suitable_travel_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every forecast week in which a destination from home is punctual and warm enough."""
    t = _tables(spark, source_dir)
    routes = _home_routes(t).where(F.col("punctual_pct") >= recommend.MIN_PUNCTUAL_PCT)
    weeks = places.city_weather_by_week(
        _measured_major(t), places.zip_codes_in_city(t.geo_relationships),
        places.weekly_zip_weather(t.forecast_day))
    spots = gold.harmonized_spots(routes, weeks, keep=["week_start"])
    return spots.where(recommend.is_suitable()).drop("total_population")


def source_cleanup_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every destination of every airport before and after the sources are cleaned.

    Shows what dirty source rows do to its figures and to whether it may be recommended.
    """
    figures = ["co2_emissions_kg_per_person", "punctual_pct", "avg_temperature_air_f"]
    keys = ["departure_airport", "airport", "geo_id"]
    suitable = F.coalesce(recommend.is_suitable(), F.lit(False))
    before, after = (
        _candidates_by_origin(tables).select(
            *keys, F.col("city").alias(f"{when}_city"), *[F.col(c).alias(f"{when}_{c}") for c in figures],
            suitable.alias(f"{when}_suitable"))
        for when, tables in (("before", _tables(spark, source_dir)), ("after", CleanedTables(spark, source_dir))))
    return before.join(after, keys, "full_outer").select(
        "departure_airport", F.coalesce("before_city", "after_city").alias("city"), "airport", "geo_id",
        *[f"{when}_{c}" for c in figures for when in ("before", "after")],
        *[F.coalesce(f"{when}_suitable", F.lit(False)).alias(f"{when}_suitable") for when in ("before", "after")])


def vacation_spots_by_location(spark: SparkSession, source_dir: str, radius_km: float = 100) -> DataFrame:
    """Destinations from home with the weather and attractions within ``radius_km`` of the airport.

    Unlike the destination table this doesn't go by city names, so namesakes can't mislead.
    """
    t = _tables(spark, source_dir)
    routes = _home_routes(t).select(F.col("arrival_airport").alias("airport"),
                                    "co2_emissions_kg_per_person", "punctual_pct").checkpoint()
    positions = flights.airport_positions(airport_directory(t.stage_files, fields=POSITION_FIELDS))
    airports = routes.select("airport", F.upper("airport").alias("iata")).join(positions, "iata").drop("iata")
    around = places.surroundings(airports, t.addresses, t.geo_index, places.weather_forecast(t.forecast_day),
                                 t.poi, t.poi_addresses, radius_km)
    return routes.join(around, "airport", "left").fillna(0, ATTRACTION_COLUMNS)


def stale_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return gold.stale_rows(t.gold_spots, _source_v2(t))


def duplicate_merge_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.duplicate_keys(_source_v1(_tables(spark, source_dir)))


def _candidates_by_origin(t: SourceTables) -> DataFrame:
    routes = flights.flights_all_origins(t.flight_schedules, t.flight_status, _lookup(t))
    return gold.harmonized_spots(routes, _city_weather(t), keep=["departure_airport"])


def vacation_spots_all_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates_by_origin(_tables(spark, source_dir))


def _chosen_by_origin(t: SourceTables) -> DataFrame:
    return gold.chosen_source_rows(_candidates_by_origin(t),
                                   ["departure_airport", "city", "airport"])


def suitable_spots_per_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.suitable_counts_per_origin(_chosen_by_origin(_tables(spark, source_dir)))


def recommendation_prompts_per_origin(
        spark: SparkSession, source_dir: str,
        instruction: str | None = recommend.DEFAULT_INSTRUCTION) -> DataFrame:
    return recommend.prompts_per_origin(_chosen_by_origin(_tables(spark, source_dir)),
                                        instruction)


# --- recommendation and notification ---------------------------------------

def suitable_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.suitable_spots(_tables(spark, source_dir).gold_spots)


def suitable_spots_after_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.suitable_spots(vacation_spots_refresh(spark, source_dir))


def suitable_spots_attractions(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.suitable_spots_with_attractions(vacation_spots_refresh_v2(spark, source_dir))


def spots_top_k(spark: SparkSession, source_dir: str, k: int = recommend.DEFAULT_TOP_K
                ) -> DataFrame:
    return recommend.lowest_co2(suitable_spots(spark, source_dir), k)


def recommendation_prompt(spark: SparkSession, source_dir: str,
                          instruction: str | None = recommend.DEFAULT_INSTRUCTION) -> DataFrame:
    return recommend.recommendation_prompt(suitable_spots(spark, source_dir), instruction)


def recommendation_prompt_top_k(spark: SparkSession, source_dir: str,
                                instruction: str | None = recommend.DEFAULT_INSTRUCTION,
                                k: int = recommend.DEFAULT_TOP_K) -> DataFrame:
    return recommend.recommendation_prompt(suitable_spots(spark, source_dir), instruction,
                                           top_k=k)


def recommendation_prompt_v2(spark: SparkSession, source_dir: str,
                             instruction: str | None = recommend.DEFAULT_INSTRUCTION
                             ) -> DataFrame:
    return recommend.recommendation_prompt(suitable_spots_attractions(spark, source_dir),
                                           instruction)


def batch_completion(spark: SparkSession, source_dir: str,
                     service: Callable[[str], str] | None = None) -> DataFrame:
    """The recommendation prompt with the service's ``response`` or ``error``.

    Without a service every call fails, as when no model is reachable.
    """
    return complete(recommendation_prompt(spark, source_dir), "prompt", service)


def notification_outbox(spark: SparkSession, source_dir: str, recipient: str | None = None,
                        service: Callable[[str], str] | None = None,
                        run_key: str | None = None, workspace: str | None = None) -> DataFrame:
    """The notification row for the current table, appended once to the outbox.

    The outbox and the model's answers are kept in ``workspace``, by default a new
    folder. A run that is repeated there with its ``run_key`` asks the model no second
    time and leaves one row.
    """
    run_key = run_key or dt.date.today().isoformat()
    return tasks.notify(_tables(spark, source_dir).gold_spots,
                        workspace or job_folder(spark, "notify"), run_key, recipient, service
                        ).select(*NOTIFICATION)


NOTIFICATION = ["recipient", "status", "subject", "body"]


def daily_task_graph(spark: SparkSession, source_dir: str, recipient: str | None = None,
                     service: Callable[[str], str] | None = None,
                     run_key: str | None = None, location: str | None = None,
                     workspace: str | None = None) -> DataFrame:
    """Refresh the destination table, then notify; returns the notification row.

    Give every day's run the same ``location`` for the table and ``workspace`` for run
    log, answers and outbox, so that it builds on the run before.
    """
    table = existing_spots(spark, source_dir, location)
    return tasks.run_daily_graph(table, _source_v1(_tables(spark, source_dir)),
                                 workspace or job_folder(spark, "daily_run"), recipient, service,
                                 run_key).select(*NOTIFICATION)


def daily_task_graph_v2(spark: SparkSession, source_dir: str, recipient: str | None = None,
                        service: Callable[[str], str] | None = None,
                        run_key: str | None = None, location: str | None = None,
                        workspace: str | None = None) -> DataFrame:
    """The daily run with attraction counts: only spots with attractions are recommended."""
    table = existing_spots(spark, source_dir, location)
    return tasks.run_daily_graph(table, _source_v2(_tables(spark, source_dir)),
                                 workspace or job_folder(spark, "daily_run"), recipient, service,
                                 run_key, SPOTS_V2_DDL, recommend.suitable_spots_with_attractions)


def missed_runs_catchup(spark: SparkSession, source_dir: str, from_date: dt.date, to_date: dt.date,
                        recipient: str | None = None, service: Callable[[str], str] | None = None,
                        location: str | None = None, workspace: str | None = None) -> DataFrame:
    """The daily run for each missed day in turn; a row per day tells what it did.

    A day's run sees the flight status rows that had arrived before it. The other sources
    are seen whole. They are read once for the whole series. With the same ``location`` and
    ``workspace``, a series that was stopped goes on where it was.
    """
    t = _tables(spark, source_dir)
    home, lookup = home_airport(t.stage_files), _lookup(t)
    table = existing_spots(spark, source_dir, location)
    by_day = flights.punctuality_by_arrival_day(t.flight_status, home).checkpoint()
    emissions = flights.flight_emissions(
        t.flight_schedules.where(F.col("departure_airport") == home)).checkpoint()
    weather = _city_weather(t).checkpoint()

    def source_of(day: dt.date) -> DataFrame:
        punctuality = flights.punctuality_before(by_day, day)
        return gold.harmonized_spots(
            flights.routes_with_both_figures(emissions, punctuality, lookup), weather)

    return tasks.catch_up(table, source_of, workspace or job_folder(spark, "catch_up"), from_date,
                          to_date, recipient, service)


def recommendation_mailing(spark: SparkSession, source_dir: str, run_key: str | None = None,
                           service: Callable[[str], str] | None = None,
                           instruction: str | None = recommend.DEFAULT_INSTRUCTION,
                           workspace: str | None = None) -> DataFrame:
    """One notification per departure airport, from one call of the model for each.

    Outbox and answers are kept in ``workspace``, by default a new folder.
    """
    prompts = recommendation_prompts_per_origin(spark, source_dir, instruction)
    return tasks.notify_each(prompts, workspace or job_folder(spark, "mailing"),
                             run_key or dt.date.today().isoformat(), service
                             ).select("departure_airport", "status", "spots_sent", "body")


# --- run log ---------------------------------------------------------------

def recent_runs(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                days: int = 1, limit: int = 100) -> DataFrame:
    return runs.recent_runs(_tables(spark, source_dir).run_log, as_of, days, limit)


def scheduled_runs(spark: SparkSession, source_dir: str,
                   as_of: dt.datetime | None = None) -> DataFrame:
    return runs.scheduled_runs(_tables(spark, source_dir).run_log, as_of)


def task_run_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_outcomes(_tables(spark, source_dir).run_log)


def task_run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_durations(_tables(spark, source_dir).run_log)
