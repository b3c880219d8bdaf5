"""Lazy query plans for the event study: normalised metrics, returns, windows and the wide dataset."""
