"""Data sources and sinks: explicit schemas, input tables and job output tables."""
