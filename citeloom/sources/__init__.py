"""Readers, parsers and writers for files, dumps, feeds, API responses and keyed tables."""
