"""Parse raw text snapshots into typed rows, convert prices to euros and merge the sources."""
