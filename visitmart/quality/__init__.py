"""Data quality checks and audits for feeds and stored tables."""
