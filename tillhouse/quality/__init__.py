"""Data quality checks, and table updates that preserve referential integrity."""
