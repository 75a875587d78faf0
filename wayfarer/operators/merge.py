"""Upsert, additive schema evolution and the audit of what an upsert changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SRC = "__src_"
_MATCHED = "__matched"


class SchemaChangeRefused(ValueError):
    """A schema change other than appending nullable columns."""


def check_additive(current: StructType, wanted: StructType) -> None:
    """Allow only appending nullable columns; a dropped, renamed, moved or retyped column is refused."""
    cur, new = current.fields, wanted.fields
    if len(new) < len(cur):
        raise SchemaChangeRefused("columns would be dropped")
    for old_field, new_field in zip(cur, new):
        if old_field.name != new_field.name:
            raise SchemaChangeRefused(
                f"column {old_field.name} would be renamed or moved to {new_field.name}")
        if old_field.dataType != new_field.dataType:
            raise SchemaChangeRefused(
                f"column {old_field.name} would change type from "
                f"{old_field.dataType.simpleString()} to {new_field.dataType.simpleString()}")
    names = {f.name for f in cur}
    for field in new[len(cur):]:
        if field.name in names:
            raise SchemaChangeRefused(f"column {field.name} would appear twice")
        if not field.nullable:
            raise SchemaChangeRefused(f"added column {field.name} must be nullable")
        names.add(field.name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` under ``schema``: existing columns unchanged, appended columns null."""
    current = StructType([f for f in df.schema.fields])
    check_additive(current, schema)
    have = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in have
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _all_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _tagged_source(source: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return source.select(*keys, *[F.col(m).alias(_SRC + m) for m in measures],
                         F.lit(True).alias(_MATCHED))


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           measures: list[str] | None = None) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``; nothing is deleted.

    * every target row whose keys equal a source key takes that row's
      measures, nulls included; all duplicate target rows of the key do;
    * target rows without a match, null keys included, stay unchanged;
    * each source key absent from the target is inserted once.

    Planned as ``target LEFT JOIN source`` plus ``source LEFT ANTI distinct
    target keys`` rather than one full outer join: AQE can split a skewed
    target key in a left join, and the distinct key list is pre-aggregated
    before its shuffle.
    """
    if measures is None:
        measures = [c for c in target.columns if c not in keys]
    tagged = _tagged_source(source, keys, measures)
    updated = target.join(tagged, on=keys, how="left").select(*[
        F.when(F.col(_MATCHED), F.col(_SRC + c)).otherwise(F.col(c)).alias(c)
        if c in measures else F.col(c)
        for c in target.columns])
    target_keys = target.select(*keys).where(_all_not_null(keys)).distinct()
    types = {f.name: f.dataType for f in target.schema.fields}
    inserted = source.join(target_keys, on=keys, how="left_anti").select(*[
        F.col(c).cast(types[c]).alias(c) if c in keys or c in measures
        else F.lit(None).cast(types[c]).alias(c)
        for c in target.columns])
    return updated.unionByName(inserted)


def merge_audit(target: DataFrame, source: DataFrame, keys: list[str],
                measures: list[str]) -> DataFrame:
    """What ``upsert(target, source)`` does to each non-null key.

    ``change`` is ``inserted`` (only in source), ``kept`` (only in target),
    ``updated`` (some target row differs from the source row in a measure,
    null against a value counting as a difference) or ``unchanged``;
    ``target_rows`` counts the key's target rows.
    """
    tagged = _tagged_source(source, keys, measures)
    same = reduce(lambda a, b: a & b,
                  [F.col(m).eqNullSafe(F.col(_SRC + m)) for m in measures])
    per_key = (target.where(_all_not_null(keys)).join(tagged, on=keys, how="left")
               .groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("target_rows"),
                    F.bool_or(F.col(_MATCHED).isNotNull()).alias("in_source"),
                    F.bool_or(F.col(_MATCHED).isNotNull() & ~same).alias("differs")))
    existing = per_key.select(
        *keys,
        F.when(~F.col("in_source"), F.lit("kept"))
         .when(F.col("differs"), F.lit("updated"))
         .otherwise(F.lit("unchanged")).alias("change"),
        F.col("target_rows"))
    target_keys = target.select(*keys).where(_all_not_null(keys)).distinct()
    inserted = (source.where(_all_not_null(keys)).join(target_keys, on=keys, how="left_anti")
                .select(*keys, F.lit("inserted").alias("change"),
                        F.lit(0).cast("bigint").alias("target_rows")))
    return existing.unionByName(inserted)


def unmatched_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows, every copy, whose keys equal no source key (null keys never match)."""
    return target.join(source.select(*keys).distinct(), on=keys, how="left_anti")
