"""Declared schemas, raw readers, CSV and table sinks."""
