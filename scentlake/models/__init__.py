"""Spark ML models: launch prices, crowd appeal, card matches and scent segments."""
