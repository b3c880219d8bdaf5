"""Statistics and models on top of the event study."""
