"""Readers for input tables, files and stored documents, and writers for results."""
