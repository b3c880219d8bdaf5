"""Tickwake measures how stocks react when companies revise their financial guidance."""

__version__ = "0.1.0"
