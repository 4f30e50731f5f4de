"""Extract fields from fetched community pages and store result pages."""
