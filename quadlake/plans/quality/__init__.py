"""Data quality reports on issues that would exclude staged rows from the reporting tables."""
