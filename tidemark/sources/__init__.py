"""Reading source tables: whole and split-range scans of files or JDBC tables, and copy settings."""
