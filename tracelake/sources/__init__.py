"""Readers for stored tables and landed telemetry (JSON, log lines)."""
