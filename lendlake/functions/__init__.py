"""Column expressions: unit scaling, time buckets and binary word decoding."""
