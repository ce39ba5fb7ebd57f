"""changeflow: change-data-capture ingest and monitoring as Spark DataFrame jobs.

Decode protobuf change events from a partitioned log, write them to a day-partitioned change
table without duplicating replayed batches, keep consumer offsets, lag and audit snapshots as
ordinary tables, compute throughput and latency metrics, and generate synthetic change traffic.
"""

__version__ = "0.1.0"
