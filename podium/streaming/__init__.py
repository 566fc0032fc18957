"""Incremental, restartable ingest of athlete registrations."""
