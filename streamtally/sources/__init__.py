"""Sources and sinks: input tables, channels, text files and CSV exports."""
