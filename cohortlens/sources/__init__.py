"""Reading raw tables, typed ingest, CSV files and published results."""
