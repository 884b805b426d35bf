"""Continuous ingest of the five topics into their histories, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright import schemas
from millwright.sources import history, messages
from millwright.streaming.sources import write_batch

HISTORY_OF_TOPIC = {
    schemas.MACHINE_TOPIC: "machine_status_log",
    schemas.WORKORDER_TOPIC: "order_status_log",
    schemas.MATERIAL_TOPIC: "material_log",
    schemas.OPERATOR_TOPIC: "operator_log",
    schemas.SCHEDULE_TOPIC: "schedule_log",
}


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Routes one micro-batch: good rows to each topic's history, bad ones to quarantine."""
    batch = batch.cache()
    bad = None
    decoded = []
    for topic, table in HISTORY_OF_TOPIC.items():
        checked = messages.checked(batch, topic).cache()
        decoded.append(checked)
        rows = history.with_day(messages.good_rows(checked, topic), table)
        write_batch(rows, f"{out}/{table}", batch_id, (history.DAY,))
        q = messages.quarantined(checked)
        bad = q if bad is None else bad.unionByName(q)
    write_batch(bad, f"{out}/quarantine", batch_id)
    for checked in decoded:
        checked.unpersist()
    batch.unpersist()


def start_ingest(
    messages_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the ingest; ``trigger`` as for ``DataStreamWriter.trigger`` (default 8 s)."""
    return (
        messages_stream.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "8 seconds"}))
        .start()
    )
