"""Readers for landed telemetry: Parquet tables, raw text logs, CSV samples and JSON snapshots."""

from vigilog.sources.tables import read_table, SCHEMAS
