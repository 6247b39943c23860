"""Report and ingestion plans composed from DataFrame operators."""
