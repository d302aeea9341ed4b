"""Data quality checks on the built models and audits of the raw feed."""
