"""Source tables without the dirt that splits or repeats their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.plans.flights import PUNCTUAL_VALUES, ROUTE, STATUS_ROUTE, TIMELINESS
from wayfarer.sources.tables import SourceTables

# Rows that agree in these columns are copies of one row, so the others needn't be compared.
ROW_KEYS = {"flight_schedules": ["schedule_id"], "flight_status": ["status_id"],
            "geo_relationships": ["geo_id", "related_geo_id"]}


def _codes(columns: list[str]) -> dict[str, Column]:
    return {c: F.upper(F.trim(c)) for c in columns}


def _timeliness() -> Column:
    plain, value = F.lower(F.replace(F.col(TIMELINESS), F.lit(" "), F.lit(""))), F.col(TIMELINESS)
    for known in PUNCTUAL_VALUES:
        value = F.when(plain == known.lower(), known).otherwise(value)
    return value


def _newest_forecasts(forecast: DataFrame) -> DataFrame:
    """Of the forecasts for one country, postal code and date, those issued last."""
    short = (F.col("country") == "US") & F.col("postal_code").rlike(r"\A[0-9]{1,4}\z")
    filled = forecast.withColumn(
        "postal_code", F.when(short, F.lpad("postal_code", 5, "0")).otherwise(F.col("postal_code")))
    issues = Window.partitionBy("country", "postal_code", "date_valid_std").orderBy(F.desc("issued_at"))
    return filled.withColumn("issue", F.rank().over(issues)).where("issue = 1").drop("issue")


def cleaned(name: str, table: DataFrame) -> DataFrame:
    """Source table ``name`` after cleaning; cleaning it again changes nothing.

    Airport codes of flights are trimmed and upper-cased. The punctual timeliness values are
    recognised whatever their case and spaces. US postal codes get their leading zeros
    back. Only the last issue of a forecast stays. Repeated rows count once.
    """
    if name == "flight_schedules":
        table = table.withColumns(_codes(ROUTE))
    elif name == "flight_status":
        table = table.withColumns({**_codes(STATUS_ROUTE), TIMELINESS: _timeliness()})
    elif name == "forecast_day":
        table = _newest_forecasts(table)
    return table.dropDuplicates(ROW_KEYS.get(name))


class CleanedTables(SourceTables):
    """``SourceTables`` that are cleaned as they are read."""

    def __getattr__(self, name: str) -> DataFrame:
        return cleaned(name, super().__getattr__(name))
