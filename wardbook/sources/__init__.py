"""Table schemas, readers, writers and storage for intermediate results."""
