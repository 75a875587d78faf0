"""Reports over zone-free times don't depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from wayfarer.plans import runs


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_and_waits_across_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = spark.sql("""
            select 1L run_id, 'refresh' name, 'SCHEDULED' state,
                   timestamp_ntz'2026-03-08 01:30:00' query_start_time,
                   timestamp_ntz'2026-03-08 02:30:00.5' completed_time,
                   timestamp_ntz'2026-03-08 03:00:59.9' scheduled_time""")
        assert runs.run_durations(log).first().duration_s == 3600
        as_of = dt.datetime(2026, 3, 8, 1, 0, 0, 900_000)
        assert runs.scheduled_runs(log, as_of).first().next_run == 7259
        assert runs.recent_runs(log, as_of + dt.timedelta(days=1)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
