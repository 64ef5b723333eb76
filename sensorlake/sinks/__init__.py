"""Sinks: chunked raw tables, lake snapshots, keyed upserts, appends and topics."""
