"""Sources and sinks: project tables, landed CSV lines and CSV files, the
editable targets table, and the forecast model store."""
