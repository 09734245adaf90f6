"""Sources and sinks: landing folders, the versioned snapshot tables, and
Spark's append-only file tables."""
