"""Data sources and sinks: lab tables, spreadsheets and the output store."""
