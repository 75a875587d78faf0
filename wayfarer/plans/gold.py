"""The destination table: its merge source, refresh, first load, schema
evolution and the reports on what a refresh does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.operators.dedup import key_counts_with_choice, one_per_key
from wayfarer.operators.merge import conform, merge_audit, unmatched_rows, upsert
from wayfarer.schemas import (
    ATTRACTION_COLUMNS,
    SPOT_KEYS,
    SPOT_MEASURES,
    SPOTS_V1_DDL,
    SPOTS_V2_DDL,
    WEATHER_COLUMNS,
    struct,
)
from wayfarer.session import shared_folder
from wayfarer.sources.table_store import VersionedTable

# Namesake cities can give one (city, airport) key several source rows; the
# row of the most populous city wins, then the lowest geo_id.
SOURCE_ROW_ORDER = [("total_population", True), ("geo_id", False)]


def harmonized_spots(routes: DataFrame, weather_by_city: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Merge source: routes joined to city weather on exact city name.

    One row per (route, city) pair; routes whose arrival city is null or
    unknown drop out. Columns named in ``keep`` come first.
    """
    joined = routes.join(weather_by_city, routes.arrival_city == weather_by_city.geo_name)
    return joined.select(
        *keep,
        F.col("arrival_city").alias("city"), F.col("arrival_airport").alias("airport"),
        "geo_id", "total_population", "co2_emissions_kg_per_person", "punctual_pct",
        *WEATHER_COLUMNS)


def harmonized_spots_v2(spots: DataFrame, attractions: DataFrame) -> DataFrame:
    """The merge source joined to attraction counts; cities without counts drop out."""
    return spots.join(attractions.select("geo_id", *ATTRACTION_COLUMNS), "geo_id").select(
        *spots.columns, *ATTRACTION_COLUMNS)


def chosen_source_rows(source: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One merge-source row per key under ``SOURCE_ROW_ORDER``."""
    return one_per_key(source, keys or SPOT_KEYS, SOURCE_ROW_ORDER)


def duplicate_keys(source: DataFrame) -> DataFrame:
    """Keys with several source rows, their count and the geo_id of the row used."""
    counted = key_counts_with_choice(source, SPOT_KEYS, SOURCE_ROW_ORDER, "geo_id",
                                     "source_rows", "chosen_geo_id")
    return counted.where(F.col("source_rows") >= 2)


def merged_spots(target: DataFrame, source: DataFrame, schema: StructType,
                 materialize: bool = True) -> DataFrame:
    """``target`` conformed to ``schema`` and upserted with one source row per key.

    The upsert reads the source twice (matches and inserts). With
    ``materialize`` the one-row-per-key source is checkpointed to the shared
    checkpoint folder first, so the flight and weather aggregates behind it
    run once, and a lost executor during the merge does not recompute them.
    """
    conformed = conform(target, schema)
    chosen = chosen_source_rows(source).select(*schema.fieldNames())
    if materialize:
        shared_folder(source.sparkSession)
        chosen = chosen.checkpoint()
    return upsert(conformed, chosen, SPOT_KEYS)


def refresh_table(table: VersionedTable, source: DataFrame, ddl: str = SPOTS_V1_DDL) -> DataFrame:
    """Upsert ``source`` into ``table`` under schema ``ddl`` and commit the result.

    A missing table starts empty with the declared schema. A table in an
    earlier schema is first evolved (only appended columns are accepted). The
    merged rows are written as a new version, so the previous one stays
    readable until the commit and a rerun from it gives the same table.
    """
    spark = source.sparkSession
    schema = struct(ddl)
    if table.exists():
        if table.schema() != schema:
            evolve_table(table, ddl)
        target = table.read()
    else:
        target = spark.createDataFrame([], schema)
    return table.commit(merged_spots(target, source, schema), "refresh")


def evolve_table(table: VersionedTable, ddl: str = SPOTS_V2_DDL) -> DataFrame:
    """Append the columns of ``ddl`` to ``table``; any other change is refused.

    Metadata only: the logged schema grows and existing files read the new
    columns as null. An already evolved table is left as it is.
    """
    schema = struct(ddl)
    current = table.read()
    if current.schema == schema:
        return current
    conform(current, schema)
    return table.evolve_schema(schema)


def audit(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per non-null key: inserted, updated, unchanged or kept, and its target rows."""
    shared_folder(source.sparkSession)
    chosen = chosen_source_rows(source).checkpoint()  # used twice, computed once
    return merge_audit(target, chosen, SPOT_KEYS, SPOT_MEASURES)


def stale_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows, every copy, that the source does not touch."""
    return unmatched_rows(target, source, SPOT_KEYS)


GOLD_SPOTS_V2_SQL = """
select *, cast(null as bigint) as aquarium_cnt, cast(null as bigint) as zoo_cnt,
       cast(null as bigint) as korean_restaurant_cnt
from gold_spots
"""
