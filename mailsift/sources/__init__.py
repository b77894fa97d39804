"""Readers: the raw mail tree, stored mail tables and the staff-role files."""
