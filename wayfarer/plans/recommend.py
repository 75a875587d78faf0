"""From the destination table to a model prompt and one notification row."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import json_array_text, json_object
from wayfarer.operators.lookup import top_k
from wayfarer.schemas import SPOT_KEYS, SPOT_MEASURES

MIN_PUNCTUAL_PCT = 50
MIN_TEMPERATURE_F = 70
DEFAULT_TOP_K = 10

DEFAULT_INSTRUCTION = (
    "Choose one trip from the JSON array after this text. Lower CO2 per passenger, higher "
    "punctuality and drier weather are better. Begin your answer with the city's name as the "
    "array spells it. Then explain in three sentences at most how it compares with the next "
    "best option, using no figures but those given.\n\n")

# Subject and body of each notification status; the body of a recommendation is the
# model's answer.
NOTIFICATION_TEXTS = {
    "no_results": (
        "No trip to suggest today",
        "None of the destinations on file is both warm and reliably served at the moment."),
    "recommended": ("Today's trip suggestion", None),
    "model_unavailable": (
        "Today's trip suggestion is missing",
        "There are suitable destinations, but the language model gave no answer."),
}


def is_suitable() -> Column:
    """Punctual and warm enough; a null in either test fails it."""
    return ((F.col("punctual_pct") >= F.lit(MIN_PUNCTUAL_PCT))
            & (F.col("avg_temperature_air_f") >= F.lit(MIN_TEMPERATURE_F)))


def has_attractions() -> Column:
    """At least one Korean restaurant and a zoo or an aquarium; null counts fail."""
    return ((F.col("korean_restaurant_cnt") > 0)
            & ((F.col("zoo_cnt") > 0) | (F.col("aquarium_cnt") > 0)))


def suitable_spots(spots: DataFrame) -> DataFrame:
    """Rows, duplicates kept, that are punctual and warm enough; CO2 is not filtered."""
    return spots.where(is_suitable())


def suitable_spots_with_attractions(spots: DataFrame) -> DataFrame:
    """Suitable rows of the second table version that also have the attractions."""
    return spots.where(is_suitable() & has_attractions())


def lowest_co2(spots: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` rows with the lowest CO2 per passenger, then city, then airport; nulls last."""
    return top_k(spots, [F.col("co2_emissions_kg_per_person").asc_nulls_last(),
                         F.col("city").asc_nulls_last(), F.col("airport").asc_nulls_last()], k)


def options_column(rows: Column) -> Column:
    """JSON array text from an array of ``(city, airport, json)`` structs, sorted by
    city then airport with nulls first."""
    return json_array_text(F.transform(F.sort_array(rows), lambda e: e["json"]))


def _spot_entry(columns: list[str]) -> Column:
    return F.struct(F.col("city"), F.col("airport"), json_object(columns).alias("json"))


def _with_prompt(df: DataFrame, instruction: str | None) -> DataFrame:
    return df.withColumn("prompt", F.concat(F.lit(instruction).cast("string"), F.col("options")))


def ordered_json_array(entries: DataFrame) -> DataFrame:
    """One row, ``options``: the ``json`` texts of ``entries`` as one JSON array
    ordered by ``(city, airport)`` with nulls first, then by the text itself.

    Entries are range-partitioned on that order and each range is sorted and
    joined into one text chunk in its own task; the final single-row step only
    concatenates the chunks in range order, never sorting or holding the
    individual rows. A per-row id ends the range key, so a key repeated on a
    third of the rows still spreads over many ranges; rows that tie up to the
    id are identical texts, so their order does not change the result.
    """
    order = [F.col("city").asc_nulls_first(), F.col("airport").asc_nulls_first(),
             F.col("json").asc_nulls_first(), F.col("row_id")]
    ranged = entries.withColumn("row_id", F.monotonically_increasing_id()).repartitionByRange(
        *order)
    chunks = (ranged.groupBy(F.spark_partition_id().alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("city", "airport", "json", "row_id")))
                   .alias("rows"))
              .select("part", F.array_join(F.transform("rows", lambda e: e["json"]), ",")
                      .alias("chunk")))
    return chunks.agg(F.sort_array(F.collect_list(F.struct("part", "chunk"))).alias("chunks")
                      ).select(json_array_text(F.transform("chunks", lambda e: e["chunk"]))
                               .alias("options"))


def recommendation_prompt(spots: DataFrame, instruction: str | None = DEFAULT_INSTRUCTION,
                          columns: list[str] | None = None,
                          top_k: int | None = None) -> DataFrame:
    """Exactly one row: ``options``, the spots as a JSON array, and ``prompt``.

    Objects carry the spots' columns under lower-case keys, null fields
    omitted, and are serialized where the rows live (see ``ordered_json_array``).
    With ``top_k`` only the ``top_k`` lowest-CO2 spots are included, cut before
    serializing.
    """
    columns = columns or spots.columns
    if top_k is not None:
        spots = lowest_co2(spots, top_k)
    entries = spots.select("city", "airport", json_object(columns).alias("json"))
    return _with_prompt(ordered_json_array(entries), instruction)


def offered_by(offers: dict[str, DataFrame]) -> DataFrame:
    """Every distinct destination key in any of ``offers``, with one boolean per name:
    whether that table has the key. A null city equals a null city."""
    rows = [spots.select(*SPOT_KEYS, *[F.lit(name == own).alias(name) for name in offers])
            for own, spots in offers.items()]
    return functools.reduce(DataFrame.union, rows).groupBy(*SPOT_KEYS).agg(
        *[F.bool_or(name).alias(name) for name in offers])


PROMPT_SPOT_COLUMNS = [*SPOT_KEYS, *SPOT_MEASURES]


def prompts_per_origin(candidates: DataFrame,
                       instruction: str | None = DEFAULT_INSTRUCTION) -> DataFrame:
    """One prompt per departure airport from its suitable destination rows (one per key).

    ``candidates`` holds one row per origin and destination key, so an
    origin's group is bounded by the number of destinations it serves, not by
    how many flight rows fed the destination measures.
    """
    entry = F.when(is_suitable(), _spot_entry(PROMPT_SPOT_COLUMNS))
    gathered = candidates.groupBy("departure_airport").agg(
        F.collect_list(entry).alias("rows"))
    return _with_prompt(
        gathered.select("departure_airport", options_column(F.col("rows")).alias("options")),
        instruction)


def suitable_counts_per_origin(candidates: DataFrame) -> DataFrame:
    """Per departure airport: destination keys and those passing the thresholds."""
    return candidates.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("candidate_keys"),
        F.count_if(F.coalesce(is_suitable(), F.lit(False))).alias("suitable_keys"))


def notification(outcome: DataFrame, recipient: str | None, keep: Sequence[str] = ()) -> DataFrame:
    """One notification row per prompt row with its model outcome.

    ``no_results`` when nothing qualified (the outcome is then ignored),
    ``recommended`` when the model answered, ``model_unavailable`` otherwise.
    ``spots_sent`` is the number of destinations in the prompt. Columns named in ``keep``
    come first.
    """
    status = (F.when(F.col("options") == F.lit("[]"), F.lit("no_results"))
              .when(F.col("response").isNotNull(), F.lit("recommended"))
              .otherwise(F.lit("model_unavailable")))
    subject = F.lit(None).cast("string")
    body = F.lit(None).cast("string")
    for name, (subject_text, body_text) in NOTIFICATION_TEXTS.items():
        subject = F.when(F.col("status") == name, F.lit(subject_text)).otherwise(subject)
        body = F.when(F.col("status") == name,
                      F.col("response") if body_text is None else F.lit(body_text)
                      ).otherwise(body)
    return (outcome.withColumn("status", status)
            .select(*keep, F.lit(recipient).cast("string").alias("recipient"), "status",
                    subject.alias("subject"), body.alias("body"),
                    F.json_array_length("options").cast("bigint").alias("spots_sent")))


SUITABLE_SPOTS_SQL = f"""
select * from gold_spots
where punctual_pct >= {MIN_PUNCTUAL_PCT} and avg_temperature_air_f >= {MIN_TEMPERATURE_F}
"""

SPOTS_TOP_K_SQL = f"""
select * from ({SUITABLE_SPOTS_SQL}) s
order by co2_emissions_kg_per_person asc nulls last, city asc nulls last, airport asc nulls last
limit {DEFAULT_TOP_K}
"""

_SUITABLE_SQL = (f"punctual_pct >= {MIN_PUNCTUAL_PCT} "
                 f"and avg_temperature_air_f >= {MIN_TEMPERATURE_F}")
