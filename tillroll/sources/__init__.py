"""Readers for loaded tables, and for DBF, CSV and workbook files from a directory or listing."""
