"""Readers, parsers and writers for the feed tables."""
