"""Data sources and sinks: input tables, files, topics and warehouses."""
