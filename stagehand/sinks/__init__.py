"""Sinks: versioned replacement snapshots, append-only history, JDBC publish."""
