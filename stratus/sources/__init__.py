"""Readers and writers: input tables, Bronze documents, Silver files and the archive fetch."""
