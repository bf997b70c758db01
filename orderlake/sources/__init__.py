"""Table sources and sinks: extracts, databases, the lake and the warehouse."""
