"""Job run history and data source freshness."""
