"""Table readers and writers for data directories, CSV exports, the warehouse and databases."""
