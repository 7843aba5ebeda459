"""Data sources and sinks: files, the data lake, the live feed and stored tables."""
