"""Read input tables and store results on any file system the cluster supports."""
