"""Data ingestion: validated loads, schema migrations and posting of imported orders."""
