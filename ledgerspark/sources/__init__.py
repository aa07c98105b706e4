"""Data sources and sinks: feed files, databases, the warehouse and its run log."""
