"""Readers: tables, uploaded files and their formats."""
