"""Structured Streaming jobs: ingest, disruption feed, debounce, live summaries, rescheduling.

Every stream keeps its progress in a checkpoint under the shared folder. Sinks are
written per micro-batch with dynamic partition overwrite on a ``batch_id`` partition, so
a batch replayed after a restart replaces exactly what it wrote before: no loss, no
duplicates. No stream drops late rows by a watermark.
"""
