"""Read-only reports on branches, exits, sessions, pages and input data quality."""
