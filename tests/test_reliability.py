"""Punctuality rule, predictions, alerts and mailings against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict

import pytest
from wayfarer.plans import reliability, tasks
from wayfarer.session import job_folder
from wayfarer.sources.tables import scan

PUNCTUAL = ("OnTime", "Early")


def backtest(rows):
    dates = {date for _, date, _, _ in rows}
    found = defaultdict(lambda: [0, 0, 0])
    for day in (d for d in dates if d + dt.timedelta(6) <= max(dates)):
        known, week = defaultdict(list), defaultdict(list)
        for route, date, timeliness, arrived in rows:
            if timeliness is not None and arrived < day:
                known[route].append(timeliness in PUNCTUAL)
            elif timeliness is not None and day <= date <= day + dt.timedelta(6):
                week[route].append(timeliness in PUNCTUAL)
        for route, flown in week.items():
            past = known[route]
            verdict = "unknown" if not past else "passed" if 2 * sum(past) >= len(past) else "failed"
            totals = found[day, verdict]
            totals[:] = totals[0] + 1, totals[1] + len(flown), totals[2] + sum(flown)
    return [(*key, routes, n, 100 * yes / n) for key, (routes, n, yes) in found.items()]


def alerts(rows, home):
    by_route = defaultdict(lambda: defaultdict(list))
    for route, _, timeliness, arrived in rows:
        if route[0] == home and timeliness is not None:
            by_route[route][arrived].append(timeliness in PUNCTUAL)
    for route, days in by_route.items():
        seen, state = [], True
        for day in sorted(days):
            seen += days[day]
            if (2 * sum(seen) >= len(seen)) != state:
                state = not state
                yield (day, *route, 100 * sum(seen) / len(seen), state)


def test_a_settled_day_keeps_its_alert(spark):
    days = spark.createDataFrame(
        [("H", "A", dt.date(2026, 1, 1), 4, 2), ("H", "A", dt.date(2026, 1, 2), 1, 0),
         ("H", "A", dt.date(2026, 1, 3), 1, 1)],
        "departure_iata_airport_code string, arrival_iata_airport_code string, ingested_on date, "
        "flights long, punctual long")
    # Written while the first day had brought one late flight only.
    before = spark.createDataFrame([(dt.date(2026, 1, 1), "H", "A", 0.0, False)], reliability.ALERT_DDL)
    assert [tuple(r) for r in reliability.new_alerts(days, before).collect()] == [
        (dt.date(2026, 1, 3), "H", "A", 50.0, True)]


def counting_model(folder):
    """A made-up model that leaves a file per call and fails for one airport."""
    def answer(prompt):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as call:
            call.write(prompt)
        if "BAD" in prompt:
            raise TimeoutError("no answer")
        return prompt.lower()
    return answer


def test_each_airport_is_asked_once(spark, tmp_path):
    prompts = spark.createDataFrame(
        [("A", '[{"x":1},{"x":2}]', "ask A"), ("B", "[]", "ask B"), ("C", '[{"x":1}]', "ask BAD"),
         ("D", '[{"x":1}]', "ask A")], "departure_airport string, options string, prompt string")
    workspace, service = job_folder(spark, "mailing"), counting_model(str(tmp_path))
    # A first run that was stopped after one airport.
    tasks.notify_each(prompts.where("departure_airport = 'A'"), workspace, "day 1", service).collect()
    for run_key, calls in (("day 1", 3), ("day 1", 3), ("day 2", 6)):
        sent = tasks.notify_each(prompts, workspace, run_key, service).select(
            "departure_airport", "status", "spots_sent", "body").collect()
        assert len(list(tmp_path.iterdir())) == calls
        rows = {r[0]: tuple(r[1:]) for r in sent}
        assert len(sent) == 4 and rows["A"] == ("recommended", 2, "ask a") and rows["D"][1:] == (1, "ask a")
        assert rows["B"][:2] == ("no_results", 0) and rows["C"][:2] == ("model_unavailable", 1)
