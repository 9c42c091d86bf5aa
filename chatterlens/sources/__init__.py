"""Data sources and sinks: archives, topics, databases and stored tables."""
