"""Staged repository files: home configuration, airport list, lookup and landing."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir
from wayfarer.plans import jobs
from wayfarer.session import job_folder
from wayfarer.sources.staged import (
    MAIN_AIRPORT_LIST_PATH,
    MAIN_HOME_PATH,
    airport_directory,
    home_airport,
    home_config,
)

STAGE_DDL = "path string, size bigint, last_modified timestamp_ntz, content string"


def stage(spark, files: dict[str, str]):
    return spark.createDataFrame([(p, len(c.encode()), None, c) for p, c in files.items()],
                                 STAGE_DDL)


def test_home_config_declared_schema(spark):
    text = json.dumps({"City": "Upper", "state": "S", "airport": "ABC", "extra": 1}, indent=4)
    rows = home_config(stage(spark, {MAIN_HOME_PATH: text,
                                     "branches/dev/data/home.json": '{"airport": "DEV"}'})
                       ).collect()
    assert [tuple(r) for r in rows] == [(None, "S", None, "ABC")]


def test_home_config_absent_gives_no_rows(spark):
    assert home_config(stage(spark, {"branches/dev/data/home.json": "{}"})).count() == 0
    assert home_airport(stage(spark, {"other.txt": "x"})) is None


# Deliberately broken file contents, made up for the test.
@pytest.mark.parametrize("content", ["{ not json", '[{"airport": "X"}]', ""])
def test_home_config_malformed_fails(spark, content):
    with pytest.raises(PySparkException):
        home_config(stage(spark, {MAIN_HOME_PATH: content})).collect()


# Made up for the test: files that go on after their first value.
@pytest.mark.parametrize("path, content", [
    (MAIN_HOME_PATH, '{"airport": "X"} oops }'), (MAIN_HOME_PATH, '{"airport": "X"} {"a": 1}'),
    (MAIN_HOME_PATH, '{"airport": "X"}, {"a": 1}'), (MAIN_HOME_PATH, '{"airport": "X"}} {}'),
    (MAIN_HOME_PATH, '{"airport": "X"}, "x": {"a": 1}'),
    (MAIN_HOME_PATH, '{"airport": "X"}, "whole": true, "x": {"a": 1}'),
    (MAIN_AIRPORT_LIST_PATH, '[["A"]], "x": [["B"]]'),
    (MAIN_AIRPORT_LIST_PATH, '[["A"]] [["B"]]'), (MAIN_AIRPORT_LIST_PATH, '[["A"]], [["B"]]'),
    (MAIN_AIRPORT_LIST_PATH, '[["A"]] oops ]')])
def test_text_after_the_first_value_fails(spark, path, content):
    read = home_config if path == MAIN_HOME_PATH else airport_directory
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD|not one JSON"):
        read(stage(spark, {path: content})).collect()


def test_home_airport_needs_the_field(spark):
    with pytest.raises(ValueError):
        home_airport(stage(spark, {MAIN_HOME_PATH: '{"city": "Nowhere"}'}))


def test_airport_directory_absent_file(spark):
    assert airport_directory(stage(spark, {"x": "[]"})).count() == 0


def test_raw_landing_replaces_per_file_name(spark):
    location = job_folder(spark, "landing_test")
    source_dir = data_dir("sf0.001")
    first = jobs.raw_file_landing(spark, source_dir, location).collect()
    second = jobs.raw_file_landing(spark, source_dir, location).collect()
    assert len(first) == len(second) == 1
    stored = spark.read.parquet(f"{source_dir}/stage_files.parquet").where(
        F.col("path") == MAIN_AIRPORT_LIST_PATH).first()
    assert second[0].file_name == "airport_list.json"
    assert second[0].content == stored.content
    assert second[0].length == len(stored.content.encode("utf-8"))


def test_landing_counts_utf8_bytes(spark):
    from wayfarer.sources.staged import land_files
    row = land_files(stage(spark, {"a/b/é.json": "añ€"}), ["a/b/é.json"]).first()
    assert (row.file_name, row.length) == ("é.json", len("añ€".encode()))


def test_files_on_storage_read_like_staged_rows(spark, tmp_path):
    from wayfarer.sources.files import read_json_object, read_positional_json, read_raw_files
    home = tmp_path / "home"
    home.mkdir()
    (home / "home.json").write_text(json.dumps({"city": "Åre", "airport": "ARE"}, indent=4))
    assert [tuple(r) for r in read_json_object(spark, str(home)).collect()] == [
        ("Åre", None, None, "ARE")]
    lists = tmp_path / "lists"
    lists.mkdir()
    (lists / "airport_list.json").write_text(json.dumps([["N", "C", "US", "AAA"], ["S"]],
                                                        indent=2))
    rows = [tuple(r) for r in read_positional_json(spark, str(lists)).orderBy("pos").collect()]
    assert rows == [(0, "N", "C", "US", "AAA"), (1, "S", None, None, None)]
    raw = read_raw_files(spark, str(lists)).first()
    assert raw.file_name == "airport_list.json"
    assert raw.length == len((lists / "airport_list.json").read_bytes())
    bad = tmp_path / "bad"  # a made-up malformed file
    bad.mkdir()
    (bad / "home.json").write_text('["not", "an", "object"]')
    with pytest.raises(PySparkException):
        read_json_object(spark, str(bad)).collect()
