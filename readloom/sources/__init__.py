"""Readers that load a sequencing site's files and tables as typed DataFrames."""
