"""Readers for landed files, and readers and writers for data lake tables."""
