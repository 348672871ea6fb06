"""Readers and parsers for input tables and landed files."""
