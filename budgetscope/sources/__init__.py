"""Readers of expenditure records, upload files and parameter tables."""
