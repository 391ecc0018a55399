"""Readers, parsers, catalog registration and file round trips."""
