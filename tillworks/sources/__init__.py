"""Sources and sinks: declared schemas, CSV exports, SQL views, and a transactional multi-table store."""
