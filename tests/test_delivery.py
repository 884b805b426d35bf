"""Message offsets accounted for, against SQL and on partitions made up for the test."""

from pyspark.sql import functions as F

from millwright.operators import delivery
from millwright.plans import ingestion
from tests.compare import assert_same, duck


def test_report_of_all_topics(spark, sf001):
    found = ingestion.audit_topic_delivery(spark, sf001).cache()
    assert_same(found.drop("quarantined"), duck(sf001), delivery.DELIVERY_SQL)
    assert found.filter("received != last_offset - first_offset + 1 - missing + repeated").isEmpty()
    bad = ingestion.quarantine_bad_messages(spark, sf001).count()
    assert found.agg(F.sum("quarantined")).first()[0] == bad


def test_missing_offsets_form_ranges(spark):
    offsets = {("a", 0): [3, 4, 4, 6, 10, 11], ("a", 1): [7], ("b", 0): [0, 2, 4]}
    rows = [(i, t, p, o, None, b"x", 1) for (t, p), all_ in offsets.items() for i, o in enumerate(all_)]
    made = spark.createDataFrame(
        rows, "msg_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, value binary, plant_id long"
    )
    found = sorted(tuple(r) for r in delivery.missing_ranges(made).collect())
    assert found == [("a", 0, 5, 5), ("a", 0, 7, 9), ("b", 0, 1, 1), ("b", 0, 3, 3)]
    assert delivery.missing_ranges(made.filter("false")).isEmpty()
    report = delivery.delivery_report(made, made.filter("topic = 'b' and msg_id = 1").select("msg_id")).collect()
    assert {(r.topic, r.kafka_partition): (r.received, r.missing, r.repeated) for r in report} == {
        ("a", 0): (6, 4, 1), ("a", 1): (1, 0, 0), ("b", 0): (3, 2, 0),
    }
