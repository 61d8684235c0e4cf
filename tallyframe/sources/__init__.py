"""Readers for stored tables and for landed feed files."""
