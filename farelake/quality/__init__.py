"""Data quality audits that run before or after source data is loaded."""
