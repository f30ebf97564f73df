"""Health metrics, completeness checks and retry decisions for landed HTTP responses."""
