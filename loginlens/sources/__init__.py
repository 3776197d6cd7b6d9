"""Sources and sinks: input readers, ingestion and day-partitioned history tables."""

from loginlens.sources.tables import Tables, scan_day

__all__ = ["Tables", "scan_day"]
