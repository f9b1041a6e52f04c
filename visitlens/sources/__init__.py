"""Sources and sinks: the visit tables, landed CSV files and CSV output."""
