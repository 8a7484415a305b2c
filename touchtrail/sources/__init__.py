"""Feed readers, raw line parsers and table storage."""
