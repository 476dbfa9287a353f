"""Source feeds for the retail dataset and the ingestion logic that creates or updates their tables."""
