"""Spark jobs that transform landed learning-platform data into reporting tables."""

__version__ = "0.1.0"
