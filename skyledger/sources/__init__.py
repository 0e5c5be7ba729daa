"""Schema definitions and the storage layer for reading and publishing tables."""
