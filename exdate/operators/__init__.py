"""Market-wide DataFrame transformations, independent of storage paths."""
