"""The scheduled run: refresh the destination table, then notify.

Tasks run in order on the driver and record themselves in a run-log table
(the same columns as the scheduler's history). Data work inside each task is
ordinary Spark jobs. Side effects are made restart-safe:

* the refresh commits a new table version only when complete;
* each call of the model leaves a record under the run's key before it is made, and its
  answer after it. A task or run that is repeated reads them, so the model is called
  at most once per run;
* the outbox has one partition per run. A run writes only its own, and only if that holds
  no row yet, so a restarted run still leaves exactly one row.

``catch_up`` makes up for missed days: it runs them in order and keeps a record of those
that are finished.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable, Iterator
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.operators.completion import CallRecords, complete
from wayfarer.plans import gold, recommend
from wayfarer.schemas import NOTIFICATION_DDL, SOURCE_DDL, SPOTS_V1_DDL, struct
from wayfarer.sources.table_store import VersionedTable

REFRESH_TASK = "vacation_spots_update"
NOTIFY_TASK = "email_notification"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLog:
    """Append-only run history at ``location``, one row per task run."""

    def __init__(self, spark: SparkSession, location: str, database_name: str = "travel_prod",
                 schema_name: str = "gold"):
        self.spark = spark
        self.location = location
        self.database_name = database_name
        self.schema_name = schema_name
        self._next_id = int(_now().timestamp() * 1_000_000)

    def record(self, name: str, state: str, scheduled: dt.datetime, started: dt.datetime,
               completed: dt.datetime | None, error: BaseException | None = None,
               attempt: int = 1) -> None:
        self._next_id += 1
        row = (self._next_id, name, self.database_name, self.schema_name, state, scheduled,
               started, completed,
               None if error is None else type(error).__name__,
               None if error is None else str(error), attempt)
        (self.spark.createDataFrame([row], SOURCE_DDL["run_log"])
         .coalesce(1).write.mode("append").parquet(self.location))

    @contextlib.contextmanager
    def task(self, name: str) -> Iterator[None]:
        """Run the body as task ``name``; record SUCCEEDED or FAILED with its times."""
        started = _now()
        try:
            yield
        except BaseException as err:
            self.record(name, "FAILED", started, started, _now(), err)
            raise
        self.record(name, "SUCCEEDED", started, started, _now())

    def read(self) -> DataFrame:
        return self.spark.read.schema(SOURCE_DDL["run_log"]).parquet(self.location)


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows at ``path``; none if nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append_once(df: DataFrame, location: str, key_column: str, key: str) -> DataFrame:
    """Add ``df`` to the table at ``location`` as its partition ``key_column = key``.

    If an earlier attempt has filled the partition, its rows stay. Returns the
    partition's rows. Other partitions are neither read nor written.
    """
    path = f"{location}/{key_column}={quote(key, safe='')}"
    if stored(df.sparkSession, path, df.schema).isEmpty():
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outbox(spark: SparkSession, workspace: str) -> DataFrame:
    """All notifications below ``workspace``, with their ``run_key``."""
    return stored(spark, f"{workspace}/outbox", struct(f"{NOTIFICATION_DDL}, run_key string"))


def model_outcome_once(prompt: DataFrame, records: str, key: str,
                       service: Callable[[str], str] | None) -> DataFrame:
    """The one prompt row with the model's ``response`` or ``error``.

    Under the same ``key`` and folder of ``records`` the model is called at most once.
    Without any qualifying spot (``options = '[]'``) it isn't called.
    """
    flagged = (prompt.withColumn("no_results", F.col("options") == F.lit("[]"))
               .withColumn("call_key", F.lit(key)))
    return complete(flagged, "prompt", service, "no_results", CallRecords(records),
                    "call_key").drop("no_results", "call_key")


SpotFilter = Callable[[DataFrame], DataFrame]


def notify(spots: DataFrame, workspace: str, run_key: str, recipient: str,
           service: Callable[[str], str] | None,
           instruction: str | None = recommend.DEFAULT_INSTRUCTION,
           spot_filter: SpotFilter = recommend.suitable_spots) -> DataFrame:
    """Filter the table, build the prompt, ask the model once and append the notification."""
    prompt = recommend.recommendation_prompt(spot_filter(spots), instruction)
    outcome = model_outcome_once(prompt, f"{workspace}/calls", run_key, service)
    row = recommend.notification(outcome, recipient)
    return append_once(row, f"{workspace}/outbox", "run_key", run_key)


def notify_each(prompts: DataFrame, workspace: str, run_key: str,
                service: Callable[[str], str] | None, calls_at_once: int = 16) -> DataFrame:
    """Ask the model once per ``departure_airport`` and append a notification for each.

    At most ``calls_at_once`` calls are made at a time. A failed call is told in its own row.
    A run that is repeated with its ``run_key`` adds only notifications that are missing, and
    repeats no call. Returns the notifications of the run.
    """
    spark, airport = prompts.sparkSession, "departure_airport"
    path = f"{workspace}/mailings/run_key={quote(run_key, safe='')}"
    schema = struct(f"{airport} string, {NOTIFICATION_DDL}")
    waiting = (prompts.join(stored(spark, path, schema).select(airport), airport, "left_anti")
               .repartition(calls_at_once, airport)
               .withColumn("no_results", F.col("options") == "[]")
               .withColumn("call_key", F.to_json(F.array(F.lit(run_key), F.col(airport)))))
    asked = complete(waiting, "prompt", service, "no_results", CallRecords(f"{workspace}/calls"), "call_key")
    recommend.notification(asked, None, keep=[airport]).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_daily_graph(spots_table: VersionedTable, source: DataFrame, workspace: str,
                    recipient: str, service: Callable[[str], str] | None = None,
                    run_key: str | None = None, ddl: str = SPOTS_V1_DDL,
                    spot_filter: SpotFilter = recommend.suitable_spots) -> DataFrame:
    """Refresh ``spots_table`` from ``source`` under schema ``ddl``; only if that
    succeeds, notify about the spots ``spot_filter`` keeps.

    For the second table version pass ``SPOTS_V2_DDL``, a source with
    attraction counts and ``recommend.suitable_spots_with_attractions``.
    Returns the notification row. A failed refresh is recorded and re-raised,
    and nothing is sent.
    """
    spark = source.sparkSession
    run_key = run_key or _now().strftime("%Y-%m-%d")
    log = RunLog(spark, f"{workspace}/run_log")
    with log.task(REFRESH_TASK):
        refreshed = gold.refresh_table(spots_table, source, ddl)
    with log.task(NOTIFY_TASK):
        row = notify(refreshed, workspace, run_key, recipient, service,
                     spot_filter=spot_filter)
    return row


FINISHED_DDL = ("run_date date, inserted_rows bigint, table_rows bigint, suitable_rows bigint, "
                "status string")


def catch_up(table: VersionedTable, source_of: Callable[[dt.date], DataFrame], workspace: str,
             from_date: dt.date, to_date: dt.date, recipient: str,
             service: Callable[[str], str] | None = None) -> DataFrame:
    """Run the daily task graph for every day from ``from_date`` to ``to_date``, in order.

    ``source_of`` gives the merge source as it stood on a day. Each refresh builds on the
    table that the day before left. A day is recorded in ``workspace`` once its
    notification is out. Called again there, the series goes on after the last day
    recorded: a day that was stopped half way is refreshed again, which changes nothing,
    and neither asks the model nor notifies twice.

    Returns one row per day: ``run_date``, ``inserted_rows`` (by its refresh),
    ``table_rows``, ``suitable_rows`` (table rows that may be recommended) and the
    notification's ``status``.
    """
    spark, path, schema = table.spark, f"{workspace}/finished_days", struct(FINISHED_DDL)

    def record(*row) -> None:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)

    done = {row.run_date: row for row in stored(spark, path, schema).collect()}
    if not done:  # the row without a date tells how large the table was before the series
        record(None, 0, table.read().count() if table.exists() else 0, None, None)
        done = {row.run_date: row for row in stored(spark, path, schema).collect()}
    latest = max((day for day in done if day), default=None)
    days = [from_date + dt.timedelta(n) for n in range((to_date - from_date).days + 1)]
    for day in days:
        if day in done:
            continue
        if latest and day < latest:
            raise ValueError(f"{day} can't be made up for: {latest} has been run already")
        sent = run_daily_graph(table, source_of(day), workspace, recipient, service,
                               run_key=day.isoformat()).first()
        rows, suitable = table.read().agg(
            F.count(F.lit(1)), F.count_if(F.coalesce(recommend.is_suitable(), F.lit(False)))).first()
        record(day, rows - done[latest].table_rows, rows, suitable, sent.status)
        done[day] = Row(table_rows=rows)
        latest = day
    return stored(spark, path, schema).where(F.col("run_date").between(from_date, to_date))
