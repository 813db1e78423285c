"""Table readers, declared schemas and snapshot writers."""
