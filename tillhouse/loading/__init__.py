"""Data ingestion: well-formed CSV folders, raw deliveries with a quarantine, order updates and the strict build."""
