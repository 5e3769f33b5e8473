"""Sources and sinks: feed readers, lineage columns, stored tables and views."""
