"""Sources and sinks: table readers, text-line ingest and result writers."""
