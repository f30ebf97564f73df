"""Writers that publish Parquet and CSV tables atomically."""
