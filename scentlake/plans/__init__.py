"""End-to-end pipelines: snapshot collection from fetched pages, and the daily run of all stages."""
