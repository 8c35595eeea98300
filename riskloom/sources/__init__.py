"""Readers and writers for tables, incoming files, scoring requests and reports."""
