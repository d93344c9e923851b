"""Table sinks for job results. All writes are atomic."""
