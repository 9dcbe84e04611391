"""Payment ingestion: CSV batches, topic messages and feature extraction."""
