"""Versioned Parquet tables with an append-only commit log.

Plain Parquet has no ``MERGE`` and cannot be overwritten while it is being
read. A ``VersionedTable`` therefore never rewrites data in place: each
change writes a new, immutable version folder, and only then appends one row
to the table's commit log. Readers open the newest logged version.

* A run stopped before its commit leaves an unlogged folder that no reader
  sees; the previous version stays readable and whole.
* A restart recomputes from the last logged version, so it yields the same
  table as one clean run.
* Adding columns is a metadata change: the logged schema grows and Parquet
  files without the new columns read them as null.

One writer per table is assumed; concurrent writers would need a store with
atomic compare-and-swap commits.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_DDL = ("version bigint, data_path string, schema_json string, operation string, "
              "committed_at timestamp_ntz")


@dataclass(frozen=True)
class Commit:
    version: int
    data_path: str
    schema_json: str
    operation: str
    committed_at: dt.datetime


_UNREAD = object()


class VersionedTable:
    """A table at ``location``: version folders plus ``_commits``.

    The newest commit is read from the log once and then tracked through this
    object's own commits (the single-writer assumption).
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.commits_path = f"{self.location}/_commits"
        self._latest = _UNREAD

    def latest_commit(self) -> Commit | None:
        """The newest commit, or ``None`` for a table never written."""
        if self._latest is _UNREAD:
            self._latest = self._read_latest()
        return self._latest

    def _read_latest(self) -> Commit | None:
        try:
            log = self.spark.read.schema(COMMIT_DDL).parquet(self.commits_path)
            rows = log.orderBy(log.version.desc()).limit(1).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        return Commit(**rows[0].asDict()) if rows else None

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def schema(self) -> StructType | None:
        commit = self.latest_commit()
        return None if commit is None else StructType.fromJson(json.loads(commit.schema_json))

    def read(self) -> DataFrame:
        """The current version under its logged schema."""
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"table at {self.location} has no committed version")
        schema = StructType.fromJson(json.loads(commit.schema_json))
        return self.spark.read.schema(schema).parquet(commit.data_path)

    def _log(self, version: int, data_path: str, schema: StructType, operation: str) -> None:
        commit = Commit(version, data_path, json.dumps(schema.jsonValue()), operation,
                        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        (self.spark.createDataFrame([tuple(commit.__dict__.values())], COMMIT_DDL)
         .coalesce(1).write.mode("append").parquet(self.commits_path))
        self._latest = commit

    def _next_version(self) -> int:
        commit = self.latest_commit()
        return 1 if commit is None else commit.version + 1

    def adopt(self, data_path: str, schema: StructType) -> DataFrame:
        """Register an existing Parquet dataset as the table's first version, without copying it."""
        if self.exists():
            raise FileExistsError(f"table at {self.location} already has versions")
        self._log(1, data_path, schema, "adopt")
        return self.read()

    def commit(self, df: DataFrame, operation: str = "write") -> DataFrame:
        """Write ``df`` as the next version and return the committed table."""
        version = self._next_version()
        data_path = f"{self.location}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(data_path)
        self._log(version, data_path, df.schema, operation)
        return self.read()

    def replace_rows(self, rows: DataFrame, keys: list[str],
                     operation: str = "replace") -> DataFrame:
        """Commit a version in which ``rows`` replace every row sharing their keys.

        Rows with other keys are carried over unchanged; nothing is deleted
        from storage. Replaying the same ``rows`` gives the same table.
        """
        if self.exists():
            kept = self.read().join(rows.select(*keys).distinct(), on=keys, how="left_anti")
            merged = kept.unionByName(rows)
        else:
            merged = rows
        return self.commit(merged, operation)

    def evolve_schema(self, schema: StructType) -> DataFrame:
        """Log ``schema`` for the current data; callers validate the change first."""
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"table at {self.location} has no committed version")
        self._log(commit.version + 1, commit.data_path, schema, "evolve")
        return self.read()
