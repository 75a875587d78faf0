"""Files of the staged repository: the home configuration and the airport list.

The repository is staged as a table of ``(path, size, last_modified, content)``
rows. Each file is one row, so parsing a file is a per-row expression; the
airport list then fans out into one row per entry with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN_HOME_PATH = "branches/main/data/home.json"
MAIN_AIRPORT_LIST_PATH = "branches/main/data/airport_list.json"
HOME_DDL = "city string, state string, state_abbreviation string, airport string"
# Positions of the fields used from each airport-list entry (0-based):
# name, city, country, IATA code.
AIRPORT_FIELDS = {"name": 0, "city": 1, "country": 2, "iata": 3}
POSITION_FIELDS = {"iata": 3, "latitude": 5, "longitude": 6}  # in degrees, as text


def staged_file(stage: DataFrame, path: str) -> DataFrame:
    """The staged row at ``path``; no rows when the file is absent."""
    return stage.where(F.col("path") == F.lit(path))


def failing_parse(ddl: str, shape: str, opener: str, closer: str) -> str:
    """SQL text that parses the column ``content`` as JSON under ``ddl``.

    Malformed text or the wrong top-level shape fails the job. The parser stops after one
    value, so the text is read twice more than needed: inside an object whose second field
    is only found if the text is closed in itself, and inside an array that must then have
    one element. Text that goes on after its first value passes one of these at most.
    """
    kind = ddl if ddl.startswith("array<") else f"struct<{ddl}>"
    strict = "map('mode', 'FAILFAST')"
    inside = (f"from_json(concat('{{\"value\":', content, ',\"whole\":true}}'), "
              f"'value {kind}, whole boolean', {strict})")
    single = f"size(from_json(concat('[', content, ']'), 'array<{kind}>', {strict})) = 1"
    shaped = rf"regexp_like(content, r'^\s*\{opener}[\s\S]*\{closer}\s*$')"
    return (f"case when {shaped} and {inside}.whole and {single} then {inside}.value "
            f"else raise_error('staged file is not {shape}') end")


HOME_JSON = failing_parse(HOME_DDL, "one JSON object", "{", "}")
ENTRIES_JSON = failing_parse("array<array<string>>", "one JSON array", "[", "]")


def home_config(stage: DataFrame, path: str = MAIN_HOME_PATH) -> DataFrame:
    """The home configuration as one row under the declared schema.

    Missing fields are null, extra fields are ignored and names match
    case-sensitively. Content that is not one JSON object fails the job.
    """
    return staged_file(stage, path).select(F.expr(HOME_JSON).alias("home")).select("home.*")


def home_airport(stage: DataFrame, path: str = MAIN_HOME_PATH) -> str | None:
    """The home airport code, or ``None`` when the home file is absent.

    One tiny value read on the driver; it then becomes a literal filter that
    Catalyst pushes into both flight scans.
    """
    rows = home_config(stage, path).select("airport").take(2)
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError(f"{path} is staged more than once")
    if rows[0]["airport"] is None:
        raise ValueError(f"{path} has no airport field")
    return rows[0]["airport"]


def home_airport_query(stage_path: str, path: str = MAIN_HOME_PATH) -> str:
    """SQL text that reads the home airport from the staged files as they are when it runs.

    ``stage_path`` is the Parquet folder of the staged files. Gives one ``airport``, or no
    row when the home file is absent; fails like ``home_airport``.
    """
    return (f"select coalesce(home.airport, raise_error('{path} has no airport field')) as airport "
            f"from (select {HOME_JSON} as home from parquet.`{stage_path}` where path = '{path}')")


def staged_size(stage: DataFrame, path: str) -> int | None:
    """Bytes of the staged file at ``path`` (one small value read on the driver), or None."""
    row = staged_file(stage, path).select("size").first()
    return None if row is None else row["size"]


def airport_directory(stage: DataFrame, path: str = MAIN_AIRPORT_LIST_PATH,
                      fields: dict[str, int] = AIRPORT_FIELDS) -> DataFrame:
    """The positional airport list, one row per entry with its 0-based position.

    Elements missing from short entries, and JSON nulls, are null; nothing is
    trimmed, re-cased, dropped or deduplicated.
    """
    exploded = staged_file(stage, path).select(
        F.posexplode(F.expr(ENTRIES_JSON)).alias("pos", "entry"))
    return exploded.select(
        F.col("pos").cast("bigint").alias("pos"),
        *[F.get(F.col("entry"), i).alias(name) for name, i in fields.items()])


def land_files(stage: DataFrame, paths: list[str]) -> DataFrame:
    """Staged files as raw-layer rows ``(file_name, length, content)``.

    ``length`` is the UTF-8 byte length of the content, which is kept as is.
    """
    return stage.where(F.col("path").isin(paths)).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.octet_length(F.col("content")).cast("bigint").alias("length"),
        F.col("content"))


HOME_CONFIG_SQL = f"""
select json_extract_string(content, '$.city') as city,
       json_extract_string(content, '$.state') as state,
       json_extract_string(content, '$.state_abbreviation') as state_abbreviation,
       json_extract_string(content, '$.airport') as airport
from stage_files where path = '{MAIN_HOME_PATH}'
"""

RAW_AIRPORT_LIST_SQL = f"""
select 'airport_list.json' as file_name, cast(octet_length(encode(content)) as bigint) as length,
       content
from stage_files where path = '{MAIN_AIRPORT_LIST_PATH}'
"""
