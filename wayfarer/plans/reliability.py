"""How far punctuality on a route can be relied on: a test of the rule on past weeks, a
chance for each coming flight, and alerts when a route changes sides.

Routes are small next to flights. Each function first adds flights up by route and day, so
that a busy route is one row per day from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.lookup import measured_broadcast
from wayfarer.plans.flights import STATUS_ROUTE, TIMELINESS, punctual_flag
from wayfarer.plans.recommend import MIN_PUNCTUAL_PCT


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("flights"), F.count_if(punctual_flag()).alias("punctual")]


def _pct(punctual: Column, flights: Column) -> Column:
    return punctual / flights * F.lit(100)


# Status rows that one task of the backtest gets, on average.
ROWS_PER_PART = 100_000


def rule_backtest(status: DataFrame, days: int = 7) -> DataFrame:
    """Did routes that passed the punctuality rule on a morning stay punctual afterwards?

    Each flight date that ``days`` days of the table begin with is a ``run_date``. What had
    been ingested before it gives a route's ``verdict``: passed, failed or unknown. The
    flights of its ``days`` days, ingested since, give the outcome. One row per run date and
    verdict: ``routes``, their ``flights`` with known timeliness and the ``punctual_pct`` of these.
    """
    route, arrived = [F.col(c) for c in STATUS_ROUTE], F.col("ingested_at").cast("date")
    # Dealt out by route once. All later steps stay in these parts, whose size doesn't grow.
    reports = (status.where(F.col(TIMELINESS).isNotNull())
               .select(*route, "flight_date", arrived.alias("ingested_on"), punctual_flag().alias("on_time"))
               .repartition(status.count() // ROWS_PER_PART + 1, *route))
    by_day = reports.groupBy(*route, "flight_date", "ingested_on").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("on_time").alias("n_punctual"))

    def counted(day: Column, known: bool) -> Column:
        return F.struct(day.alias("run_date"), F.lit(known).alias("is_known"))

    date, ingested_on = F.col("flight_date"), F.col("ingested_on")
    week = F.when(date.isNull(), F.array().cast("array<date>")).otherwise(
        F.filter(F.sequence(F.date_sub(date, days - 1), date), lambda day: day <= ingested_on))
    uses = F.concat(F.array(counted(ingested_on, True)), F.transform(week, lambda day: counted(day, False)))
    sums = [F.sum(F.when(F.col("is_known") == known, F.col(n))).alias(name) for name, n, known in (
        ("known", "n", True), ("known_punctual", "n_punctual", True),
        ("flights", "n", False), ("punctual", "n_punctual", False))]
    before = Window.partitionBy(*route).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    past = _pct(F.sum("known_punctual").over(before), F.sum("known").over(before))
    judged = (by_day.select(*route, "n", "n_punctual", F.inline(uses)).groupBy(*route, "run_date").agg(*sums)
              .withColumn("past_pct", past).where(F.col("flights") > 0))
    dates = status.select(F.col("flight_date").alias("run_date")).distinct()
    last = dates.agg(F.max("run_date").alias("last"))
    dates = measured_broadcast(dates.where(
        F.date_add("run_date", days - 1) <= last.select("last").scalar()))
    verdict = (F.when(F.col("past_pct") >= MIN_PUNCTUAL_PCT, "passed")
               .when(F.col("past_pct").isNotNull(), "failed").otherwise("unknown"))
    return (judged.join(dates, "run_date", "left_semi").groupBy("run_date", verdict.alias("verdict"))
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("flights").alias("flights"),
                 _pct(F.sum("punctual"), F.sum("flights")).alias("punctual_pct")))


# How many flights the wider average weighs in a narrower one: that of all flights in an
# arrival airport's share, and this in a route's.
ARRIVAL_PRIOR, ROUTE_PRIOR = 50, 4


def punctual_chances(status: DataFrame, split_date: dt.date) -> DataFrame:
    """The chance that each flight from ``split_date`` on arrives punctually.

    It is the share of punctual flights on its route. The fewer flights a route has had, the
    more the share at its arrival airport counts, and for rare airports that of all
    flights. Codes compare trimmed and in upper case. Only flights and reports from before
    ``split_date`` are used; with none at all, every chance is one half.
    """
    route = [F.upper(F.trim(c)).alias(name) for c, name in zip(STATUS_ROUTE, ("origin", "airport"))]
    split = F.lit(split_date)
    flown = status.where((F.col("flight_date") < split) & F.col(TIMELINESS).isNotNull()
                         & (F.col("ingested_at") < split.cast("timestamp_ntz")))
    routes = measured_broadcast(flown.groupBy(*route).agg(*_counts()))
    total = routes.agg(F.sum("punctual") / F.sum("flights")).first()[0]
    overall = F.lit(0.5 if total is None else total)

    def share(punctual: Column, flights: Column, wider: Column, prior: int) -> Column:
        return (punctual + wider * prior) / (flights + prior)

    airports = F.broadcast(routes.groupBy("airport").agg(
        share(F.sum("punctual"), F.sum("flights"), overall, ARRIVAL_PRIOR).alias("at_airport")))
    at_airport = F.coalesce("at_airport", overall)
    chance = share(F.coalesce("punctual", F.lit(0)), F.coalesce("flights", F.lit(0)), at_airport, ROUTE_PRIOR)
    return (status.where(F.col("flight_date") >= split).dropDuplicates(["status_id"])
            .select("status_id", *route).join(airports, "airport", "left")
            .join(routes, ["origin", "airport"], "left")
            .select("status_id", chance.alias("punctual_probability")))


ALERT_DDL = ("alert_date date, departure_iata_airport_code string, arrival_iata_airport_code string, "
             "punctual_pct double, reliable boolean")


def new_alerts(by_day: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts that are due after those in ``alerts``: one for each day on which a route changes sides.

    ``by_day`` has the ``flights`` and ``punctual`` ones that each route's reports brought on a
    day (``ingested_on``). A route is reliable while its punctuality up to the day's end passes
    the rule, and before its first day. Days up to a route's latest alert are settled.
    """
    days = Window.partitionBy(*STATUS_ROUTE).orderBy("ingested_on")
    latest = alerts.groupBy(*STATUS_ROUTE).agg(
        F.max("alert_date").alias("settled"), F.max_by("reliable", "alert_date").alias("was_reliable"))
    states = by_day.select(*STATUS_ROUTE, "ingested_on", _pct(
        F.sum("punctual").over(days), F.sum("flights").over(days)).alias("punctual_pct"))
    reliable = F.col("punctual_pct") >= MIN_PUNCTUAL_PCT
    later = (states.join(latest, STATUS_ROUTE, "left")
             .where(F.col("settled").isNull() | (F.col("ingested_on") > F.col("settled")))
             .withColumn("reliable", reliable)
             .withColumn("before", F.coalesce(F.lag("reliable").over(days), "was_reliable", F.lit(True))))
    return later.where("reliable != before").select(
        F.col("ingested_on").alias("alert_date"), *STATUS_ROUTE, "punctual_pct", "reliable")
