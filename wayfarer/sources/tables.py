"""Source tables: scans checked against the declared schema, and previews."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfarer.schemas import SOURCE_DDL, struct

FOOTERS_AT_ONCE = 32
# Files whose schema was found right, with the application and schema they were checked for.
_checked: set[tuple[str, str, str]] = set()


class SchemaMismatch(ValueError):
    """The stored columns of a table do not carry its declared schema."""


def check_schema(stored: StructType, declared: StructType, table: str = "table") -> None:
    """Refuse a table whose stored columns lack a declared column or type it differently.

    Extra stored columns are allowed; they are pruned by the caller's select.
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_schemas(spark: SparkSession, files: list[str]) -> list[StructType]:
    """The schema in each file's footer. Each is read by a Spark task of its own, many at once."""
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(lambda file: spark.read.parquet(file).schema, files))


def scan(spark: SparkSession, source_dir: str, name: str, ddl: str | None = None,
         path: str | None = None) -> DataFrame:
    """Read source table ``name`` from ``source_dir``, or ``path``, under its declared schema.

    The schema stored in every file is checked first, once per file and session, because
    a column that only some files lack would silently read as null. The scan then
    projects the declared columns, so Catalyst prunes every column a query does
    not use and pushes its filters into the Parquet reader.
    """
    declared = struct(ddl or SOURCE_DDL[name])
    df = spark.read.parquet(path or table_path(source_dir, name))
    check_schema(df.schema, declared, name)
    files = [unquote(file) for file in df.inputFiles()]
    if len(files) > 1:  # of a single file, Spark has just given the schema
        application = spark.sparkContext.applicationId
        files = [f for f in files if (application, f, declared.simpleString()) not in _checked]
        for file, stored in zip(files, stored_schemas(spark, files)):
            check_schema(stored, declared, f"{name}, file {file}")
        _checked.update((application, f, declared.simpleString()) for f in files)
    return df.select(*declared.fieldNames())


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` arbitrary rows, to prove a source is readable.

    A plain limit: Spark stops scanning once ``n`` rows are found.
    """
    return df.limit(n)


FLIGHT_STATUS_SCAN_SQL = "select * from flight_status"


class SourceTables:
    """Lazy access to the source tables of one folder, by attribute name, plus
    derived DataFrames built once per handle (see ``derived``).

    ``paths`` names tables that lie elsewhere."""

    def __init__(self, spark: SparkSession, source_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._paths = paths or {}
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build) -> DataFrame:
        """``build()`` on first use, the same DataFrame afterwards."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def path(self, name: str) -> str:
        return self._paths.get(name) or table_path(self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_DDL:
            raise AttributeError(name)
        return scan(self.spark, self.source_dir, name, path=self.path(name))
