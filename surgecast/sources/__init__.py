"""Readers and writers: input tables, raw payloads (JSON, XML, CSV) and sinks."""
