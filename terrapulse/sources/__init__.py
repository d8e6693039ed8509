"""Readers, file parsers and sinks."""
