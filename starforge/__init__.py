"""Starforge turns messy delimited movie files into a star-schema warehouse and reports on it."""

__version__ = "0.1.0"
