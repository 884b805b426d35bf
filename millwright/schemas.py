"""Declared schemas of the history tables and the raw topic messages.

Every read uses one of these, so no job ever infers a schema from the data.
"""

from pyspark.sql import types as T

MACHINE_STATUS = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("expected_repair_min", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

ORDER_STATUS = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

MATERIAL = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

OPERATOR = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("operator_id", T.StringType()),
        T.StructField("shift", T.StringType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

SCHEDULE = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("end_minutes", T.IntegerType()),
        T.StructField("tardy_minutes", T.IntegerType()),
        T.StructField("triggered_by", T.StringType()),
        T.StructField("trigger_detail", T.StringType()),
        T.StructField("solved_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("plant_id", T.LongType()),
    ]
)

TABLES = {
    "machine_status_log": MACHINE_STATUS,
    "order_status_log": ORDER_STATUS,
    "material_log": MATERIAL,
    "operator_log": OPERATOR,
    "schedule_log": SCHEDULE,
    "topic_messages": TOPIC_MESSAGES,
}

# Topic names as published by the plants.
MACHINE_TOPIC = "machine.status"
WORKORDER_TOPIC = "mes.workorder.status"
MATERIAL_TOPIC = "erp.material.events"
OPERATOR_TOPIC = "hr.operator.availability"
SCHEDULE_TOPIC = "plan.schedule.updates"
TOPICS = [MACHINE_TOPIC, WORKORDER_TOPIC, MATERIAL_TOPIC, OPERATOR_TOPIC, SCHEDULE_TOPIC]
