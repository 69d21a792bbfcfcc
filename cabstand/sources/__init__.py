"""Raw file ingestion and table storage."""
