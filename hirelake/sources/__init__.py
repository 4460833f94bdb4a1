"""Sources and sinks: stored tables, landed files and captured responses."""
