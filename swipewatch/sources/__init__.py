"""Data sources and sinks: input tables, raw exports, persisted tables and result files."""
