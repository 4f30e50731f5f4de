"""The star schema (brand and product dimensions, daily fact tables) and the feature store."""
