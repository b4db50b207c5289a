"""Readers and writers for input tables, topics, the text archive and the output store."""
