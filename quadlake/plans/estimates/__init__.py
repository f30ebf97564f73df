"""Approximate aggregations and machine learning models of course and video usage."""
