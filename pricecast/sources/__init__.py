"""Readers for landed tables and payload extractors (HTML, JSON, sheet cells)."""
