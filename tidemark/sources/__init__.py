"""Readers and decoders: tables, topic records, text lines, folders, JDBC."""
