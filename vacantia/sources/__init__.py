"""Readers and writers for landing folders, page files, catalogues and stored tables."""
