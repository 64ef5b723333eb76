"""Column expressions: JSON decoding, time buckets and statistics."""
