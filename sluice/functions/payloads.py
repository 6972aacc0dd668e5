"""Typing of landed broker messages.

A message is valid when ``value`` parses as a JSON object whose ``ad_id`` is an integer and whose
``timestamp`` is a number (epoch seconds, up to microseconds). ``cost`` is kept when it is a JSON
number or a text in the form of one, ``click`` when it is an integer, and ``channel`` exactly as sent.

Messages are parsed to Spark's variant type. ``schema_of_variant`` of a field gives its JSON type (integers
report ``BIGINT``, fractions ``DECIMAL(p,s)`` or ``DOUBLE``, text ``STRING``, JSON null ``VOID``). The
message, its fields and their types are each computed once, in steps that build on each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json_fields import doc
from sluice.functions.timefns import from_epoch_micros, shift_hours

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FIELDS = ["ad_id", "timestamp", "cost", "click", "channel"]
TYPED_FIELDS = FIELDS[:4]
EVENT_SHIFT_HOURS = -8
LAST_SECOND = 253_402_300_800


def _bound(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the rows above read as they are.

    They come from a one-row generator. Neither filters nor other columns that use them are merged into it, so
    each is computed once for a row.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed payload fields and a rejection ``reason`` (null for valid messages).

    Added columns: ``is_object``, ``has_timestamp``, ``reason``, ``ad_id``, ``cost``, ``channel``,
    ``click``, ``event_seconds`` (decimal epoch seconds), ``event_micros`` and ``orig_ts``
    (event wall-clock time shifted by ``EVENT_SHIFT_HOURS``).
    """
    starts_object = F.col("value").rlike(r"^[ \t\r\n]*\{")
    parsed = _bound(messages, _doc=F.when(starts_object, doc("value")))
    fields = _bound(parsed, **{f"_{f}": F.variant_get("_doc", f"$.{f}", "variant") for f in FIELDS})
    kinds = _bound(fields, **{f"_{f}_type": F.coalesce(F.schema_of_variant(f"_{f}"), F.lit("")) for f in TYPED_FIELDS})

    def value(field: str, kind: str) -> Column:
        return F.try_variant_get(f"_{field}", "$", kind)

    # A timestamp beyond the year 9999 is no date, such as one in microseconds.
    seconds = F.when(F.rlike("_timestamp_type", F.lit(NUMBER_TYPE)), value("timestamp", "decimal(38,6)"))
    cost_text = F.when(F.col("_cost_type") == "STRING", value("cost", "string"))
    is_cost = F.rlike("_cost_type", F.lit(NUMBER_TYPE)) | F.coalesce(cost_text.rlike(NUMBER_TEXT), F.lit(False))
    valued = _bound(
        kinds, is_object=F.col("_doc").isNotNull(),
        ad_id=F.when(F.col("_ad_id_type").isin(INTEGER_TYPES), value("ad_id", "long")),
        _cost_value=F.when(is_cost, value("cost", "double")), channel=value("channel", "string"),
        click=F.when(F.col("_click_type").isin(INTEGER_TYPES), value("click", "long")), _seconds=seconds)
    dated = F.abs("_seconds") < LAST_SECOND
    ready = valued.select(
        *messages.columns, "is_object", "ad_id", "channel", "click",
        F.when(F.abs("_cost_value") < float("inf"), F.col("_cost_value")).alias("cost"),
        F.when(dated, F.col("_seconds")).alias("event_seconds"))
    micros = (F.col("event_seconds") * 1_000_000).cast("long")
    return ready.select(
        *messages.columns, "is_object", F.col("event_seconds").isNotNull().alias("has_timestamp"),
        F.when(~F.col("is_object"), "not_json").when(F.col("ad_id").isNull(), "no_ad_id")
         .when(F.col("event_seconds").isNull(), "no_timestamp").alias("reason"),
        "ad_id", "cost", "channel", "click", "event_seconds", micros.alias("event_micros"),
        shift_hours(from_epoch_micros(micros), EVENT_SHIFT_HOURS).alias("orig_ts"))


EVENT_COLUMNS = ["topic", "partition", "offset", "create_time", "ad_id", "cost", "channel", "click",
                 "orig_ts", "last_ts"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "ingest_ts", "value", "reason"]


def typed_events(messages: DataFrame) -> DataFrame:
    """The typed ad-event table: one row per valid landed row, redeliveries included."""
    return (
        parse_messages(messages)
        .filter(F.col("reason").isNull())
        .withColumn("last_ts", shift_hours("ingest_ts", EVENT_SHIFT_HOURS))
    )
