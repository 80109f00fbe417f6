"""Checkpointed streaming ingest, live windows and rollup maintenance."""
