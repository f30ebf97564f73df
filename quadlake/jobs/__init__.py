"""Batch jobs that execute plans and handle writes, validation and run tracking."""
