"""Readers and writers for tables, documents and scratch data."""
