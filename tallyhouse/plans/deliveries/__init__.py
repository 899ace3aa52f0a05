"""CSV file ingestion, validation and export."""
