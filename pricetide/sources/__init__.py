"""Readers for input tables and parsers for delivered files."""
