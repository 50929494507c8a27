"""Structured Streaming versions of the refresh jobs.

Each job reads landed files as a stream and keeps its state in Spark's
checkpointed state store. The aggregating jobs upsert the updated groups of
each micro-batch into a month-partitioned table (one row per group); the
ingestion job writes each micro-batch into a partition named by its batch id.
Either way a batch replayed after a restart writes the same rows again, so
every batch lands exactly once.
"""

from gridtrack.streaming.jobs import stream_area_tracker, stream_response_ingest, stream_unit_energy

__all__ = ["stream_area_tracker", "stream_response_ingest", "stream_unit_energy"]
