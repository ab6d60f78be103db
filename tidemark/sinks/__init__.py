"""Destination tables: staged replacement, create-if-absent and dynamic partition overwrite in a catalog namespace."""
