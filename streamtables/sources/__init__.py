"""Readers: tables, message topics, line streams, schema registry, Avro and JSON files."""
