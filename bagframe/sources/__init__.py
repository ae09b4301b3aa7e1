"""Data I/O: declared schemas, input tables, output sinks and shared scratch storage."""
