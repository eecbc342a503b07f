"""Table schemas, readers, sinks and schema recognition."""
