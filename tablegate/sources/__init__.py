"""Readers for control tables, landing zone files, Excel workbooks, JSON and stored tables."""
