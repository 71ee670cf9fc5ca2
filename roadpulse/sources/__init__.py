"""Data sources and sinks: tables, topics, dimensions and work folders."""
