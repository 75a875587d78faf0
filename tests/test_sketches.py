"""Approximate aggregates against brute-force exact answers."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wayfarer.operators.sketches import log_bucket_quantiles
from wayfarer.plans import jobs


def exact_quantile(values: list[float], q: float) -> float:
    """Smallest v with at least ceil(q * n) values <= v."""
    ordered = sorted(values)
    rank = math.ceil(q * len(ordered) - 1e-12)
    return ordered[max(rank, 1) - 1]


def test_exact_quantile_definition():
    assert exact_quantile([1, 2, 3, 4], 0.5) == 2
    assert exact_quantile([5], 0.9) == 5
    assert exact_quantile(list(range(1, 11)), 0.9) == 9


def test_log_buckets_within_accuracy_on_odd_values(spark):
    rng = random.Random(7)
    rows = []
    groups = {
        "wide": [rng.lognormvariate(3, 2) for _ in range(3000)],
        "signed": [rng.uniform(-50, 50) for _ in range(500)] + [0.0] * 20,
        "single": [42.0],
        "ties": [7.5] * 9 + [8.0],
        "tiny": [1e-6, 2e-6, 3e-6],
        "negative": [-3.0, -2.0, -1.0, -0.5],
    }
    for key, values in groups.items():
        rows += [(key, v) for v in values]
    rows += [("wide", None), ("nulls_only", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r.k: r for r in log_bucket_quantiles(
        df, ["k"], F.col("v"), {"p50": 0.5, "p90": 0.9}, 0.01).collect()}
    assert "nulls_only" not in out
    for key, values in groups.items():
        assert out[key].kept_rows == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            exact = exact_quantile(values, q)
            got = out[key][name]
            assert abs(got - exact) <= 0.01 * abs(exact) + 1e-15, (key, name, got, exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_route_quantiles_match_brute_force(spark, dataset):
    source_dir = data_dir(dataset)
    schedules = pd.read_parquet(f"{source_dir}/flight_schedules.parquet")
    kept = schedules[(schedules.seats != 0) & schedules.seats.notna()
                     & schedules.estimated_co2_total_tonnes.notna()]
    kept = kept.assign(v=kept.estimated_co2_total_tonnes / kept.seats * 1000)
    got = {(r.departure_airport, r.arrival_airport): r
           for r in jobs.route_co2_quantiles_approx(spark, source_dir).collect()}
    groups = kept.groupby(["departure_airport", "arrival_airport"])["v"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        row = got[key]
        vals = list(values)
        assert row.kept_rows == len(vals)
        for name, q in (("p50_kg", 0.5), ("p90_kg", 0.9)):
            exact = exact_quantile(vals, q)
            assert abs(row[name] - exact) <= 0.02 * abs(exact) + 1e-12, (key, name)
