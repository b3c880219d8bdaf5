"""Batch jobs on a store. Each job is idempotent and publishes its tables atomically."""
