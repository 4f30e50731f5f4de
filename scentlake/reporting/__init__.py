"""The daily market report: data tables and a self-contained HTML page."""
