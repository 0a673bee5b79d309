"""Decode raw tick records into typed ticks and quarantined rejects.

A raw record is a broker envelope ``(arrival_id, key, value, record_ts, ...)``
whose value should be a JSON object
``{"message_id", "symbol", "price", "event_time", "volume"}``.  The value
is parsed once, JVM-side, into a VARIANT; the JSON type of every field is
checked from the variant so that, for example, a price sent as the string
``"abc"`` or a fractional message ID is rejected instead of being coerced.

Rules:
  * a record is a tick when its value is a JSON object with an integer
    ``message_id`` (exact, 64-bit), a non-empty string ``symbol`` (kept as
    sent) and a numeric ``price`` (zero and negative allowed);
  * ``volume`` is the integer if it is one, else NULL;
  * ``event_time`` is the payload's ISO-8601 string when it names a valid
    instant (no offset means UTC), else the broker's ``record_ts``;
  * everything else is a reject with the first failing reason among
    ``not_json``, ``no_message_id``, ``no_symbol``, ``no_price``.
The broker key is ignored; replays stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.timekeys import parse_iso_instant

TICK_COLUMNS = ["arrival_id", "message_id", "symbol", "price", "event_time", "volume", "record_ts"]

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FIELDS = {"message_id": "bigint", "symbol": "string", "price": "double", "volume": "int", "event_time": "string"}


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def _is_number(kind: Column) -> Column:
    return _is_integer(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that later steps read instead of computing them again.

    They come from a one-row ``inline`` generator.  The optimizer neither
    pushes a filter below a generator nor copies its expressions into every
    place that names them.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(row)))


def parse_tick_records(raw: DataFrame) -> DataFrame:
    """All raw records with their decoded fields and a reject reason.

    ``reason`` is NULL for records that become ticks.  Downstream
    ``decoded_ticks`` and ``rejected_ticks`` split this one pass.

    The value is parsed once into a VARIANT; each field's type, value and
    instant are taken from it once.
    """
    doc = raw.select(*raw.columns, F.expr("try_parse_json(value)").alias("_doc"))
    # A text that parses is an object if it begins as one.
    is_object = F.col("_doc").isNotNull() & F.ltrim("value", F.lit(" \t\r\n")).startswith("{")
    # The parser stops after the first complete value.  Nothing can follow an
    # object whose only closing brace ends the text; other texts must also
    # parse inside an array and inside an object.
    text = F.trim("value")
    plain = F.instr(text, "}") == F.length(text)
    alone = F.expr("try_parse_json(concat('[', value, ']')) IS NOT NULL AND try_parse_json(concat('{\"v\":', value, '}')) IS NOT NULL")
    fields = {"_is_object": F.coalesce(is_object & (plain | alone), F.lit(False))}
    for name, kind in _FIELDS.items():
        fields[f"_{name}_kind"] = F.expr(f"schema_of_variant(variant_get(_doc, '$.{name}'))")
        fields[f"_{name}"] = F.expr(f"try_variant_get(_doc, '$.{name}', '{kind}')")
    parsed = _computed_once(doc, **fields)
    event_time_text = F.when(F.col("_event_time_kind") == "STRING", F.col("_event_time"))
    parsed = _computed_once(parsed, _payload_time=parse_iso_instant(event_time_text))
    ok = F.col("_is_object")
    parsed = parsed.select(
        *raw.columns,
        "_is_object",
        F.when(ok & _is_integer(F.col("_message_id_kind")), F.col("_message_id")).alias("message_id"),
        F.when(ok & (F.col("_symbol_kind") == "STRING"), F.col("_symbol")).alias("symbol"),
        F.when(ok & _is_number(F.col("_price_kind")), F.col("_price")).alias("price"),
        F.when(ok & _is_integer(F.col("_volume_kind")), F.col("_volume")).alias("volume"),
        F.when(ok, event_time_text).alias("event_time_text"),
        "_payload_time",
    )
    reason = (
        F.when(~ok, "not_json")
        .when(F.col("message_id").isNull(), "no_message_id")
        .when(F.col("symbol").isNull() | (F.col("symbol") == ""), "no_symbol")
        .when(F.col("price").isNull(), "no_price")
    )
    return parsed.select(
        *raw.columns,
        "message_id",
        "symbol",
        "price",
        "volume",
        "event_time_text",
        F.coalesce("_payload_time", "record_ts").alias("event_time"),
        F.when(F.col("_payload_time").isNotNull(), "payload").otherwise("record").alias("time_source"),
        reason.alias("reason"),
    )


def ticks_and_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One persisted pass over raw records, its ticks and its rejects.

    Only what the two tables hold is kept: the text of rejects, not that of ticks.
    """
    rejected = F.col("reason").isNotNull()
    value = F.when(rejected, F.col("value")).alias("value")
    parsed = parse_tick_records(raw).select(*TICK_COLUMNS, "reason", value).persist()
    return (
        parsed,
        parsed.filter(~rejected).select(*TICK_COLUMNS),
        parsed.filter(rejected).select("arrival_id", "reason", "value", "record_ts"),
    )


def decoded_ticks(raw: DataFrame) -> DataFrame:
    """Typed ticks: one row per accepted raw record."""
    return parse_tick_records(raw).filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def rejected_ticks(raw: DataFrame) -> DataFrame:
    """Rejected raw records with the first reason that applies."""
    return (
        parse_tick_records(raw)
        .filter(F.col("reason").isNotNull())
        .select("arrival_id", "reason", "value", "record_ts")
    )


def event_time_sources(raw: DataFrame) -> DataFrame:
    """Per accepted tick, which time stamps it: the payload or the record."""
    return (
        parse_tick_records(raw)
        .filter(F.col("reason").isNull())
        .select("arrival_id", "event_time_text", "event_time", "time_source")
    )


def events_as_ticks(events: DataFrame) -> DataFrame:
    """Read the shared events table as ticks.

    ``event_id`` is the message ID, ``event_type`` the symbol, ``value`` the
    price and ``ts`` (a zone-less timestamp) the event time taken as UTC,
    whatever the session's zone is.  Rows missing any of those are skipped.
    """
    return events.filter(
        F.col("event_type").isNotNull() & F.col("value").isNotNull() & F.col("ts").isNotNull()
    ).select(
        F.col("event_id").alias("message_id"),
        F.col("event_type").alias("symbol"),
        F.col("value").alias("price"),
        F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp").alias("event_time"),
    )
