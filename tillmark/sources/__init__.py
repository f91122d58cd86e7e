"""Data sources and sinks: declared tables, delimited files and the warehouse."""
