"""Sources and sinks: schemas, table scans, delimited text, drop-line parsing and storage folders."""
