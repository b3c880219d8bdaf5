"""Datasets for the report's charts and tables, computed from the wide dataset."""
