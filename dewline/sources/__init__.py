"""Data sources and sinks: tables, topics, folders and the device type database."""
