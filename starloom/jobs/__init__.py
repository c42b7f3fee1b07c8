"""End-to-end batch loads from raw files to stored datasets and catalog tables."""
