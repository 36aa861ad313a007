"""Data sources and sinks: tables, topics, history files and the store."""
