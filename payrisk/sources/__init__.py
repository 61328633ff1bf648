"""Data sources and sinks: tables, record files, topics and stores."""
