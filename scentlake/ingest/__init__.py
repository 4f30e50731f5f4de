"""Ingestion of raw historical data, landed CSV and JSON files, and exchange rate feeds."""
