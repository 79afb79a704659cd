"""Readers and parsers for the raw exports: play, name and alias lines, terrain cells."""
