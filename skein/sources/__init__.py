"""Readers of the raw line feeds and writers of result files."""
