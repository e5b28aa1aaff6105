"""Readers and writers for the text formats and stored tables."""
