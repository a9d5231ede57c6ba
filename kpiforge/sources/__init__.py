"""Sources and sinks: table readers, extract ingestion, CSV import and export."""
