"""Sources and sinks: raw log lines, collector rows and text reports."""
