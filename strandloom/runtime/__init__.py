"""What every job needs around its DataFrames: a session, scratch tables and size limits."""
