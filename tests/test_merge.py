"""Upsert, one-row-per-key, schema evolution and the merge audit on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.dedup import one_per_key
from wayfarer.operators.merge import (
    SchemaChangeRefused,
    check_additive,
    conform,
    merge_audit,
    upsert,
)
from wayfarer.plans import gold
from wayfarer.schemas import SPOTS_V1_DDL, SPOTS_V2_DDL, struct
from wayfarer.session import job_folder
from wayfarer.sources.table_store import VersionedTable

T_DDL = "city string, airport string, a double, b double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def target(spark):
    return spark.createDataFrame([
        ("Oslo", "OSL", 1.0, 2.0),
        ("Oslo", "OSL", 1.5, 2.5),      # duplicate key: both copies are updated
        ("Rome", "FCO", 3.0, None),     # not in source: kept
        (None, "XXX", 9.0, 9.0),        # null city never matches
        ("Lima", "LIM", 4.0, 4.0),      # in source with equal values
    ], T_DDL)


@pytest.fixture
def source(spark):
    return spark.createDataFrame([
        ("Oslo", "OSL", None, 7.0),     # a null replaces the old value
        ("Lima", "LIM", 4.0, 4.0),
        ("Kyiv", "KBP", 5.0, 6.0),      # new key: inserted once
        (None, "XXX", 1.0, 1.0),        # null key: inserted, never matched
    ], T_DDL)


def test_upsert_updates_keeps_and_inserts(spark, target, source):
    merged = upsert(target, source, ["city", "airport"])
    assert rows(merged) == sorted([
        ("Oslo", "OSL", None, 7.0), ("Oslo", "OSL", None, 7.0),
        ("Rome", "FCO", 3.0, None), (None, "XXX", 9.0, 9.0), ("Lima", "LIM", 4.0, 4.0),
        ("Kyiv", "KBP", 5.0, 6.0), (None, "XXX", 1.0, 1.0)], key=repr)


def test_upsert_laws(spark, target, source):
    keys = ["city", "airport"]
    clean_source = source.where(F.col("city").isNotNull())
    once = upsert(target, clean_source, keys)
    twice = upsert(once, clean_source, keys)
    assert rows(once) == rows(twice)
    new_keys = clean_source.join(target, keys, "left_anti").select(*keys).distinct().count()
    assert once.count() == target.count() + new_keys
    reshuffled = upsert(target.repartition(7), clean_source.repartition(3), keys)
    assert rows(reshuffled) == rows(once)


def test_one_per_key_prefers_population_then_geo_id(spark):
    df = spark.createDataFrame([
        ("Springfield", "SPI", "geoId/2", 200000.0),
        ("Springfield", "SPI", "geoId/1", 200000.0),
        ("Springfield", "SPI", "geoId/0", 150000.0),
        ("Springfield", "SPI", "geoId/9", None),
        ("Dover", "DOV", "geoId/5", None),
    ], "city string, airport string, geo_id string, total_population double")
    chosen = {(r.city, r.airport): r.geo_id
              for r in one_per_key(df, ["city", "airport"], gold.SOURCE_ROW_ORDER).collect()}
    assert chosen == {("Springfield", "SPI"): "geoId/1", ("Dover", "DOV"): "geoId/5"}


def test_additive_changes_only(spark):
    v1, v2 = struct(SPOTS_V1_DDL), struct(SPOTS_V2_DDL)
    check_additive(v1, v2)
    check_additive(v2, v2)
    with pytest.raises(SchemaChangeRefused):
        check_additive(v2, v1)
    with pytest.raises(SchemaChangeRefused):
        check_additive(v1, struct(SPOTS_V1_DDL.replace("punctual_pct double",
                                                         "punctual_pct string")))
    with pytest.raises(SchemaChangeRefused):
        check_additive(v1, struct(SPOTS_V1_DDL.replace("punctual_pct", "punctuality")))


def test_conform_appends_nulls_and_keeps_rows(spark, target):
    out = conform(target, struct(T_DDL + ", n bigint"))
    assert out.columns == ["city", "airport", "a", "b", "n"]
    assert out.where(F.col("n").isNotNull()).count() == 0
    assert out.count() == target.count()


def test_evolve_is_metadata_only_and_refuses_other_changes(spark):
    table = VersionedTable(spark, job_folder(spark, "evolve_test"))
    table.commit(spark.createDataFrame([("A", "AAA", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)],
                                       SPOTS_V1_DDL))
    before = table.latest_commit().data_path
    evolved = gold.evolve_table(table, SPOTS_V2_DDL)
    assert evolved.columns[-3:] == ["aquarium_cnt", "zoo_cnt", "korean_restaurant_cnt"]
    assert table.latest_commit().data_path == before
    assert gold.evolve_table(table, SPOTS_V2_DDL).count() == 1
    with pytest.raises(SchemaChangeRefused):
        gold.evolve_table(table, SPOTS_V1_DDL)
    assert table.read().columns == evolved.columns


def test_merge_audit_classes(spark, target, source):
    audit = {(r.city, r.airport): (r.change, r.target_rows) for r in
             merge_audit(target, source, ["city", "airport"], ["a", "b"]).collect()}
    assert audit == {
        ("Oslo", "OSL"): ("updated", 2),
        ("Rome", "FCO"): ("kept", 1),
        ("Lima", "LIM"): ("unchanged", 1),
        ("Kyiv", "KBP"): ("inserted", 0),
    }


def test_refresh_rerun_and_restart_give_one_clean_run(spark):
    target = spark.createDataFrame([("A", "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], SPOTS_V1_DDL)
    source = spark.createDataFrame(
        [("A", "AAA", "geoId/1", 2e5, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0),
         ("B", "BBB", "geoId/2", 3e5, 3.0, 3.0, 3.0, 3.0, 3.0, 3.0)],
        "city string, airport string, geo_id string, total_population double, "
        "co2_emissions_kg_per_person double, punctual_pct double, avg_temperature_air_f double, "
        "avg_relative_humidity_pct double, avg_cloud_cover_pct double, "
        "precipitation_probability_pct double")
    table = VersionedTable(spark, job_folder(spark, "refresh_test"))
    table.commit(target)
    first = rows(gold.refresh_table(table, source))
    # A stopped run leaves an unlogged version folder; readers still see the last commit.
    gold.merged_spots(table.read(), source, struct(SPOTS_V1_DDL)).write.parquet(
        f"{table.location}/v999999-stopped")
    reopened = VersionedTable(spark, table.location)
    assert rows(reopened.read()) == first
    assert rows(gold.refresh_table(reopened, source)) == first


def test_evolved_table_keeps_its_rows(spark):
    table = VersionedTable(spark, job_folder(spark, "evolve_test"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.createDataFrame([("A", "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], SPOTS_V1_DDL))
    evolved = gold.evolve_table(table, SPOTS_V2_DDL)
    assert rows(evolved) == [("A", "AAA", *[1.0] * 6, *[None] * 3)]


def test_upsert_with_a_hot_key_under_skew_splitting(spark):
    hot = [("Hot", "HOT", float(i), 0.0) for i in range(3000)]
    cold = [(f"C{i}", f"K{i % 50}", 1.0, 1.0) for i in range(6000)]
    target = spark.createDataFrame(hot + cold, T_DDL).repartition(16)
    source_rows = [("Hot", "HOT", 9.0, 9.0), ("C1", "K1", 2.0, 2.0), ("New", "NEW", 3.0, 3.0)]
    source = spark.createDataFrame(source_rows * 5, T_DDL)  # repeated rows, one kept per key
    chosen = one_per_key(source, ["city", "airport"], [("a", False)])
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        merged = upsert(target, chosen, ["city", "airport"]).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(merged) == len(hot) + len(cold) + 1
    hot_rows = [r for r in merged if r.city == "Hot"]
    assert len(hot_rows) == 3000 and all((r.a, r.b) == (9.0, 9.0) for r in hot_rows)
    assert sum(1 for r in merged if (r.city, r.airport) == ("C1", "K1") and r.a == 2.0) == 1
    assert [tuple(r) for r in merged if r.city == "New"] == [("New", "NEW", 3.0, 3.0)]
