"""Source table readers and idempotent Parquet table writers."""
