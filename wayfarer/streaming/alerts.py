"""Alerts about routes from home, kept up to date while flight status rows keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.plans.flights import STATUS_ROUTE, punctuality_by_arrival_day
from wayfarer.plans.reliability import ALERT_DDL, new_alerts
from wayfarer.plans.tasks import stored
from wayfarer.schemas import struct
from wayfarer.streaming.running import RunningResult, arriving, keep_current


def route_alerts(spark: SparkSession, landing_dir: str, workspace: str, home: str | None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the flight status files that are new in ``landing_dir``; returns all alerts so far.

    The stream keeps counts per route and day of arrival in ``workspace``, for one ``home``.
    Called again there, it goes on after the last file taken in. Alerts that these counts
    make due are then appended to the lasting table. A route's alerts are written in one
    file or not at all, so a run that was stopped while writing adds only what is missing.
    The latest day counts as ended; should it go on, later alerts follow from those written.
    """
    by_day = punctuality_by_arrival_day(
        arriving(spark, "flight_status", landing_dir, max_files_per_trigger), home)
    counts = RunningResult(spark, f"{workspace}/result", by_day.schema, [*STATUS_ROUTE, "ingested_on"])
    keep_current(by_day, counts, f"{workspace}/checkpoint").awaitTermination()
    path, schema = f"{workspace}/alerts", struct(ALERT_DDL)
    new_alerts(counts.read(), stored(spark, path, schema)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
