"""Output writers. They never overwrite or delete data, so the target path must not already exist."""
