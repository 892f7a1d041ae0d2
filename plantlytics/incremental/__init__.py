"""Materialized results, updated incrementally as deliveries (batches of new rows) arrive."""
