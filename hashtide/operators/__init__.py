"""Table transforms and reports, grouped by the data they read."""
