"""DataFrame-to-DataFrame operators that work on key and time columns, independent of any particular table."""
