"""Source tables, the versioned table store, staging extracts and object I/O."""
