"""Decoding, validating and ingesting raw topic messages.

Machine status arrives as UTF-8 JSON; the other four topics as registry-framed Avro.
A message is either ingested into its topic's history or quarantined with the first check
it fails, so bad input never stops a job or a stream:

* ``undecodable`` - not a JSON object, or a wrong Avro header, schema id or length;
* ``missing_field`` - a required field absent or null;
* ``bad_time`` - event_time, solved_at or due_date does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import schemas
from millwright.functions.time import parse_due_date, parse_event_time
from millwright.sources.avro import DECODED_FIELDS, decode_framed_udf

SCHEMA_IDS = {
    schemas.WORKORDER_TOPIC: 417,
    schemas.MATERIAL_TOPIC: 418,
    schemas.OPERATOR_TOPIC: 419,
    schemas.SCHEDULE_TOPIC: 420,
}
UNDECODABLE, MISSING_FIELD, BAD_TIME = "undecodable", "missing_field", "bad_time"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _kind(doc: Column, name: str) -> Column:
    return F.schema_of_variant(_field(doc, name))


def _text(doc: Column, name: str) -> Column:
    return F.when(_kind(doc, name) == F.lit("STRING"), F.variant_get(doc, f"$.{name}", "string"))


def _machine_documents(messages: DataFrame) -> DataFrame:
    """machine.status messages with their JSON object in ``_doc``, NULL if the value isn't one.

    The parser ignores what follows a value, so the text is parsed inside an array and inside
    an object: more text after it breaks one of the two.
    """
    text = F.col("value").cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    doc = F.try_variant_get(F.when(F.is_valid_utf8(text) & nested.isNotNull(), listed), "$[0]", "variant")
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    found = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & single, F.lit(False))
    return messages.filter(F.col("topic") == schemas.MACHINE_TOPIC).withColumn("_doc", F.when(found, doc))


def decode_machine_json(messages: DataFrame) -> DataFrame:
    """Typed fields of every machine.status message, without validation.

    A value that is not UTF-8 JSON holding one object is ``corrupt`` with all fields NULL.
    Text fields are taken only when the JSON value is a string, the repair estimate only
    when it is a number.
    """
    d, v = _machine_documents(messages), F.col("_doc")
    repair_kind = _kind(v, "expected_repair_min")
    repair = F.when(
        repair_kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$.expected_repair_min", "double")
    )
    return d.select(
        "msg_id",
        "plant_id",
        _text(v, "machine_id").alias("machine_id"),
        _text(v, "status").alias("status"),
        _text(v, "type").alias("type"),
        _text(v, "reason").alias("reason"),
        repair.alias("expected_repair_min"),
        _text(v, "event_time").alias("event_time_text"),
        v.isNull().alias("corrupt"),
    )


def decode_machine_messages(messages: DataFrame) -> DataFrame:
    """Machine messages with parsed ``event_time`` and their first failed check (or NULL)."""
    d, v = _machine_documents(messages), F.col("_doc")
    time_kind = _kind(v, "event_time")
    repair = F.when(
        _kind(v, "expected_repair_min").rlike(_NUMBER_TYPES),
        F.try_variant_get(v, "$.expected_repair_min", "double"),
    )
    d = d.select(
        "msg_id",
        "topic",
        "plant_id",
        "value",
        v.isNotNull().alias("_object"),
        _text(v, "machine_id").alias("machine_id"),
        _text(v, "status").alias("status"),
        _text(v, "type").alias("type"),
        _text(v, "reason").alias("reason"),
        repair.alias("expected_repair_min"),
        (time_kind.isNotNull() & (time_kind != F.lit("VOID"))).alias("_has_time"),
        parse_event_time(_text(v, "event_time")).alias("event_time"),
    )
    error = (
        F.when(~F.col("_object"), UNDECODABLE)
        .when(
            F.col("machine_id").isNull() | F.col("status").isNull() | ~F.col("_has_time"),
            MISSING_FIELD,
        )
        .when(F.col("event_time").isNull(), BAD_TIME)
    )
    return d.withColumn("error", error).drop("_object", "_has_time")


def _with_avro(messages: DataFrame) -> DataFrame:
    """Messages of the Avro topics with their decoded frame in ``_avro``; one decoder pass."""
    ids = F.create_map(*[x for k, v in SCHEMA_IDS.items() for x in (F.lit(k), F.lit(v))])
    return messages.filter(F.col("topic").isin(*SCHEMA_IDS)).withColumn(
        "_avro", decode_framed_udf(F.col("value"), F.try_element_at(ids, F.col("topic")))
    )


def decode_avro_messages(messages: DataFrame) -> DataFrame:
    """Schema id, decode flag and typed fields of every message of the four Avro topics."""
    return _with_avro(messages).select(
        "msg_id",
        "topic",
        F.col("_avro.schema_id").alias("schema_id"),
        F.col("_avro.decoded").alias("decoded"),
        *[F.col(f"_avro.{n}").alias(n) for n, _ in DECODED_FIELDS],
    )


def avro_checked(messages: DataFrame) -> DataFrame:
    """Avro messages of all four topics, decoded, with times parsed and ``error`` set."""
    d = _with_avro(messages).select(
        "msg_id",
        "topic",
        "plant_id",
        "value",
        F.col("_avro.decoded").alias("decoded"),
        *[F.col(f"_avro.{n}").alias(n) for n, _ in DECODED_FIELDS],
    )
    t = parse_event_time(F.col("time_text"))
    due = parse_due_date(F.col("due_date_text"))
    is_material = F.col("topic") == F.lit(schemas.MATERIAL_TOPIC)
    bad_time = t.isNull() | (is_material & due.isNull())
    error = F.when(~F.col("decoded"), UNDECODABLE).when(bad_time, BAD_TIME)
    return d.withColumn("event_time", t).withColumn("due_date", due).withColumn("error", error)


INGEST_COLUMNS = {
    schemas.MACHINE_TOPIC: ["machine_id", "status", "type", "reason", "expected_repair_min", "event_time"],
    schemas.WORKORDER_TOPIC: ["order_id", "status", "priority", "event_time"],
    schemas.MATERIAL_TOPIC: ["order_id", "event", "due_date", "event_time"],
    schemas.OPERATOR_TOPIC: ["operator_id", "shift", "available", "event_time"],
    schemas.SCHEDULE_TOPIC: [
        "order_id",
        "machine_id",
        "end_minutes",
        "tardy_minutes",
        "triggered_by",
        "trigger_detail",
        "solved_at",
    ],
}


def checked(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, decoded, with ``error`` set to the first failed check or NULL."""
    if topic == schemas.MACHINE_TOPIC:
        return decode_machine_messages(messages)
    d = avro_checked(messages.filter(F.col("topic") == F.lit(topic)))
    if topic == schemas.SCHEDULE_TOPIC:
        d = d.withColumn("solved_at", F.col("event_time"))
    return d


def good_rows(checked_: DataFrame, topic: str, ingested_at: Column | None = None) -> DataFrame:
    """The history rows of a topic's good messages: ``seq`` is the message id."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return checked_.filter(F.col("error").isNull()).select(
        F.col("msg_id").alias("seq"), "plant_id", *INGEST_COLUMNS[topic], stamp.alias("ingested_at")
    )


def quarantined(checked_: DataFrame) -> DataFrame:
    """The bad messages of a topic: id, topic, plant, first failed check and raw value."""
    return checked_.filter(F.col("error").isNotNull()).select(
        "msg_id", "topic", "plant_id", "error", "value"
    )


def quarantine_all(messages: DataFrame) -> DataFrame:
    """Bad messages of all five topics; other topics are ignored."""
    return quarantined(decode_machine_messages(messages)).unionByName(
        quarantined(avro_checked(messages))
    )
