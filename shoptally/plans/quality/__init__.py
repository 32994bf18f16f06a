"""Data quality checks that leave the source data unchanged."""
