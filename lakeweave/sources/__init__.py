"""Sources and sinks: raw table folders, message logs, CSV landing folders, document
snapshots, the lakehouse table layout and the audit log."""
