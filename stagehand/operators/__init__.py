"""DataFrame operators: joins, content checks, CSV records, events, quality."""
