"""Reports over the task run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import truncated_seconds_between

SCHEDULED = "SCHEDULED"


def _as_of(as_of: dt.datetime | None):
    """``as_of`` as written, or else the time now in UTC, as the run log is written;
    whatever the time zone of the process or the session."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def recent_runs(run_log: DataFrame, as_of: dt.datetime | None = None, days: int = 1,
                limit: int = 100) -> DataFrame:
    """Runs scheduled since ``as_of`` minus ``days`` (inclusive, no upper bound),
    newest first, at most ``limit``: a top-k, merged from per-partition tops."""
    since = F.timestamp_add("DAY", F.lit(-days), _as_of(as_of))
    return (run_log.where(F.col("scheduled_time") >= since)
            .orderBy(F.col("scheduled_time").desc(), F.col("run_id").desc())
            .limit(limit))


def scheduled_runs(run_log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Pending runs with ``next_run``: whole seconds from ``as_of`` until each is due."""
    return run_log.where(F.col("state") == F.lit(SCHEDULED)).select(
        truncated_seconds_between(_as_of(as_of), F.col("scheduled_time")).alias("next_run"),
        "scheduled_time", "name", "state")


def run_outcomes(run_log: DataFrame) -> DataFrame:
    """Runs per environment database, task name and state."""
    return run_log.groupBy("database_name", "name", "state").agg(
        F.count(F.lit(1)).alias("runs"))


def run_durations(run_log: DataFrame) -> DataFrame:
    """Whole seconds from start to completion of every run that has both."""
    return (run_log.where(F.col("query_start_time").isNotNull()
                          & F.col("completed_time").isNotNull())
            .select("run_id", "name", "state",
                    truncated_seconds_between("query_start_time", "completed_time")
                    .alias("duration_s")))


def recent_runs_sql(as_of: dt.datetime, days: int = 1, limit: int = 100) -> str:
    return f"""
select * from run_log
where scheduled_time >= timestamp '{as_of:%Y-%m-%d %H:%M:%S}' - interval {days} day
order by scheduled_time desc, run_id desc
limit {limit}
"""


def scheduled_runs_sql(as_of: dt.datetime) -> str:
    return f"""
select cast(date_diff('second', timestamp '{as_of:%Y-%m-%d %H:%M:%S}',
                      date_trunc('second', scheduled_time)) as bigint) as next_run,
       scheduled_time, name, state
from run_log where state = '{SCHEDULED}'
"""


TASK_RUN_OUTCOMES_SQL = """
select database_name, name, state, count(*) as runs
from run_log group by database_name, name, state
"""

TASK_RUN_DURATIONS_SQL = """
select run_id, name, state,
       cast(date_diff('second', date_trunc('second', query_start_time),
                      date_trunc('second', completed_time)) as bigint) as duration_s
from run_log
where query_start_time is not null and completed_time is not null
"""
