"""Input tables, output table storage and source validation."""
