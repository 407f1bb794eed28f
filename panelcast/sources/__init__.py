"""Readers and writers for input tables, workbooks, CSV outputs and stored tables."""
