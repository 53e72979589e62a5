"""Declared schemas, typed table readers, request parsing and sinks."""
