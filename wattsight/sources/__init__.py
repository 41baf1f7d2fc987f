"""Sources and sinks: declared schemas and readers for every table the jobs use."""
