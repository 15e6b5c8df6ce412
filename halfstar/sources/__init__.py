"""Readers for tables, text files and zip archives, and storage for job output."""
