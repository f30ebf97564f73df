"""Column expression helpers for IDs, timestamps, JSON and HTML. All run natively in the JVM."""
