"""Whole jobs composed from sources, functions, operators and sinks."""
