"""Data sources and sinks: table definitions, the store, delivered files, topics and scratch space."""
