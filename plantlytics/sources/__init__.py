"""Input table readers, file ingestion, and result storage."""
