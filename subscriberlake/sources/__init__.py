"""Readers and writers: raw tables, landing files, documents, topics and table versions."""
