"""Data I/O: schema definitions, input tables, the store and published datasets."""
