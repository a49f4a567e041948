"""Data I/O: declared schemas, workspaces, training text and merging tables."""
