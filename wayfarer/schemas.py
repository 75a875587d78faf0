"""Declared schemas of the source tables and of the destination table."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables, as stored. Timestamps carry no time zone.
SOURCE_DDL = {
    "flight_schedules": (
        "schedule_id bigint, carrier_code string, flight_number bigint, departure_date date, "
        "departure_airport string, arrival_airport string, aircraft_type string, seats bigint, "
        "distance_km double, estimated_co2_total_tonnes double, published_at timestamp_ntz"),
    "flight_status": (
        "status_id bigint, carrier_code string, flight_number bigint, flight_date date, "
        "departure_iata_airport_code string, arrival_iata_airport_code string, "
        "scheduled_arrival timestamp_ntz, actual_ingate timestamp_ntz, "
        "arrival_actual_ingate_timeliness string, flight_state string, ingested_at timestamp_ntz"),
    "forecast_day": (
        "postal_code string, country string, date_valid_std date, issued_at timestamp_ntz, "
        "avg_temperature_air_2m_f double, avg_humidity_relative_2m_pct double, "
        "avg_cloud_cover_tot_pct double, probability_of_precipitation_pct double, "
        "tot_precipitation_in double, avg_wind_speed_10m_mph double"),
    "timeseries": (
        "geo_id string, variable string, variable_name string, date date, value double, "
        "unit string"),
    "geo_index": "geo_id string, geo_name string, level string",
    "geo_relationships": (
        "geo_id string, geo_name string, level string, related_geo_id string, "
        "related_geo_name string, related_level string"),
    "poi": "poi_id bigint, poi_name string, category_main string, category_alternate string",
    "poi_addresses": "poi_id bigint, address_id bigint, relationship_type string",
    "addresses": (
        "address_id bigint, number string, street_name string, unit string, id_zip string, "
        "id_city string, id_country string, latitude double, longitude double"),
    "run_log": (
        "run_id bigint, name string, database_name string, schema_name string, state string, "
        "scheduled_time timestamp_ntz, query_start_time timestamp_ntz, "
        "completed_time timestamp_ntz, error_code string, error_message string, "
        "attempt_number bigint"),
    "gold_spots": (
        "city string, airport string, co2_emissions_kg_per_person double, "
        "punctual_pct double, avg_temperature_air_f double, avg_relative_humidity_pct double, "
        "avg_cloud_cover_pct double, precipitation_probability_pct double"),
    "stage_files": "path string, size bigint, last_modified timestamp_ntz, content string",
}

WEATHER_COLUMNS = [
    "avg_temperature_air_f",
    "avg_relative_humidity_pct",
    "avg_cloud_cover_pct",
    "precipitation_probability_pct",
]
ATTRACTION_COLUMNS = ["aquarium_cnt", "zoo_cnt", "korean_restaurant_cnt"]
SPOT_KEYS = ["city", "airport"]
SPOT_MEASURES = ["co2_emissions_kg_per_person", "punctual_pct", *WEATHER_COLUMNS]

# The destination table: the first version, and the second one that appends
# the attraction counts.
SPOTS_V1_DDL = SOURCE_DDL["gold_spots"]
SPOTS_V2_DDL = (SPOTS_V1_DDL + ", aquarium_cnt bigint, zoo_cnt bigint, "
                "korean_restaurant_cnt bigint")
# A row of the outbox; the last column is how many spots the model was told of.
NOTIFICATION_DDL = ("recipient string, status string, subject string, body string, "
                    "spots_sent bigint")


def struct(ddl: str) -> StructType:
    """A ``StructType`` from a DDL column list."""
    return StructType.fromDDL(ddl)
