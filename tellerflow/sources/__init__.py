"""Sources and sinks: CSV drop folders in, dated CSV exports out."""
