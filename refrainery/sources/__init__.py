"""Readers and writers: explicit schemas, file formats and crash-safe outputs."""
