"""Stored tables and their readers and writers: declared schemas, current bars,
vendor payloads, run-metric files, header-CSV series files and the stage sink."""
