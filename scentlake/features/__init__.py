"""Model-ready features: derived metrics, encodings, scaling and pruning."""
