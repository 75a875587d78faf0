"""Filters, the ordered cap, prompts and notifications."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from conftest import data_dir
from wayfarer.plans import gold, jobs, recommend
from wayfarer.schemas import SPOTS_V1_DDL

SPOTS = [
    ("Oslo", "OSL", 10.0, 80.0, 75.0, None, 20.0, 30.0),
    (None, "NUL", 5.0, 90.0, 90.0, 1.0, 1.0, 1.0),
    ("Oslo", None, 7.0, 50.0, 70.0, 1.0, 1.0, 1.0),
    ("Amman", "AMM", None, 60.0, 99.0, 1.0, 1.0, 1.0),
    ("Cold", "CLD", 1.0, 99.0, 69.9, 1.0, 1.0, 1.0),
    ("Late", "LTE", 1.0, 49.9, 99.0, 1.0, 1.0, 1.0),
    ("Nulls", "NLL", 1.0, None, 99.0, 1.0, 1.0, 1.0),
]


@pytest.fixture
def spots(spark):
    return spark.createDataFrame(SPOTS, SPOTS_V1_DDL)


def test_suitable_thresholds_are_inclusive(spots):
    kept = {(r.city, r.airport) for r in recommend.suitable_spots(spots).collect()}
    assert kept == {("Oslo", "OSL"), (None, "NUL"), ("Oslo", None), ("Amman", "AMM")}


def test_lowest_co2_orders_nulls_last(spots):
    got = [(r.city, r.airport) for r in recommend.lowest_co2(spots, 4).collect()]
    assert got == [("Cold", "CLD"), ("Late", "LTE"), ("Nulls", "NLL"), (None, "NUL")]


def test_prompt_serializes_sorted_objects(spark, spots):
    row = recommend.recommendation_prompt(recommend.suitable_spots(spots), "Pick: ").first()
    options = json.loads(row.options)
    assert [(o.get("city"), o.get("airport")) for o in options] == [
        (None, "NUL"), ("Amman", "AMM"), ("Oslo", None), ("Oslo", "OSL")]
    assert "avg_relative_humidity_pct" not in options[-1]
    assert "co2_emissions_kg_per_person" not in options[1]
    assert all(k == k.lower() for o in options for k in o)
    assert row.prompt == "Pick: " + row.options


def test_prompt_on_no_spots_and_null_instruction(spark, spots):
    empty = recommend.recommendation_prompt(spots.limit(0), None).collect()
    assert len(empty) == 1
    assert empty[0].options == "[]" and empty[0].prompt is None


def test_notification_statuses(spark):
    # Model answers and errors made up for the test.
    outcomes = spark.createDataFrame(
        [("[]", "ignored", None), ('[{"city": "A"}]', "Go to A", None),
         ('[{"city": "A"}]', None, "RuntimeError: down")],
        "options string, response string, error string")
    rows = recommend.notification(outcomes, "me@example.com").collect()
    assert [r.status for r in rows] == ["no_results", "recommended", "model_unavailable"]
    assert rows[1].body == "Go to A"
    assert all(r.recipient == "me@example.com" and r.subject for r in rows)
    assert rows[0].body == recommend.NOTIFICATION_TEXTS["no_results"][1]


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_prompt_matches_brute_force(spark, dataset):
    source_dir = data_dir(dataset)
    gold_spots = pd.read_parquet(f"{source_dir}/gold_spots.parquet")
    suitable = gold_spots[(gold_spots.punctual_pct >= 50) & (gold_spots.avg_temperature_air_f >= 70)]
    expected = [{k: v for k, v in rec.items() if v is not None and not (
        isinstance(v, float) and math.isnan(v))} for rec in suitable.to_dict("records")]
    expected.sort(key=lambda o: (o.get("city") is not None, o.get("city") or "",
                                 o.get("airport") is not None, o.get("airport") or ""))
    got = json.loads(jobs.recommendation_prompt(spark, source_dir).first().options)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g.get("city"), g.get("airport")) == (e.get("city"), e.get("airport"))
    got_sorted = sorted(got, key=lambda o: json.dumps(o, sort_keys=True))
    want_sorted = sorted(expected, key=lambda o: json.dumps(o, sort_keys=True))
    for g, e in zip(got_sorted, want_sorted):
        assert g.keys() == e.keys() and all(_close(g[k], e[k]) for k in g)


def test_top_k_prompt_has_at_most_k(spark):
    row = jobs.recommendation_prompt_top_k(spark, data_dir("sf0.01")).first()
    assert len(json.loads(row.options)) <= recommend.DEFAULT_TOP_K


def test_prompts_per_origin_match_per_origin_counts(spark):
    source_dir = data_dir("sf0.01")
    counts = {r.departure_airport: (r.candidate_keys, r.suitable_keys)
              for r in jobs.suitable_spots_per_origin(spark, source_dir).collect()}
    prompts = {r.departure_airport: json.loads(r.options)
               for r in jobs.recommendation_prompts_per_origin(spark, source_dir).collect()}
    assert set(prompts) == set(counts)
    for origin, options in prompts.items():
        assert len(options) == counts[origin][1]
        assert all(set(o) <= set(recommend.PROMPT_SPOT_COLUMNS) for o in options)


def test_home_origin_prompt_agrees_with_home_source(spark):
    source_dir = data_dir("sf0.01")
    home_rows = gold.chosen_source_rows(jobs.harmonized_vacation_spots(spark, source_dir))
    suitable_home = recommend.suitable_spots(home_rows).count()
    home = jobs.home_config_load(spark, source_dir).first().airport
    per_origin = {r.departure_airport: r.suitable_keys
                  for r in jobs.suitable_spots_per_origin(spark, source_dir).collect()}
    assert per_origin.get(home, 0) == suitable_home


def test_prompt_of_a_hot_repeated_key_keeps_every_row_in_order(spark):
    hot = [("Hot", "HOT", float(i % 3), 90.0, 80.0, 1.0, 1.0, 1.0) for i in range(3000)]
    other = [("Alpha", "AAA", 1.0, 90.0, 80.0, 1.0, 1.0, 1.0), (None, "NUL", 1.0, 90.0, 80.0,
                                                                 1.0, 1.0, 1.0)]
    spots = spark.createDataFrame(hot + other, SPOTS_V1_DDL).repartition(8)
    options = json.loads(recommend.recommendation_prompt(spots, "x").first().options)
    assert len(options) == len(hot) + len(other)
    keys = [(o.get("city") is not None, o.get("city") or "", o.get("airport") or "",
             o["co2_emissions_kg_per_person"]) for o in options]
    assert keys == sorted(keys)


def _as_objects(df):
    objects = [{k.lower(): v for k, v in r.asDict().items() if v is not None}
               for r in df.collect()]
    return sorted(objects, key=lambda o: json.dumps(o, sort_keys=True))


@pytest.mark.parametrize("prompt_job, spots_job", [
    (jobs.recommendation_prompt_top_k, jobs.spots_top_k),
    (jobs.recommendation_prompt_v2, jobs.suitable_spots_attractions),
])
def test_prompt_round_trips_its_spots(spark, prompt_job, spots_job):
    source_dir = data_dir("sf0.01")
    options = json.loads(prompt_job(spark, source_dir).first().options)
    assert [(o.get("city") is None, o.get("city"), o.get("airport") is None, o.get("airport"))
            for o in options] == sorted(
        [(o.get("city") is None, o.get("city"), o.get("airport") is None, o.get("airport"))
         for o in options], key=lambda k: (not k[0], k[1] or "", not k[2], k[3] or ""))
    got = sorted(options, key=lambda o: json.dumps(o, sort_keys=True))
    want = _as_objects(spots_job(spark, source_dir))
    assert len(got) == len(want) and len(got) > 0
    for g, w in zip(got, want):
        assert g.keys() == w.keys() and all(_close(g[k], w[k]) for k in g)
