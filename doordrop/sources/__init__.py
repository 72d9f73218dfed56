"""Readers and writers for input tables, uploaded files, result stores and scratch tables."""
