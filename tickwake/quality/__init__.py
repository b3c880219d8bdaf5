"""Data quality checks: constraints, dataset validation, and audits of metrics and prices."""
