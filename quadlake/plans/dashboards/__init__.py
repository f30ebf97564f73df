"""Summaries by course, account and term that feed the dashboards."""
