"""Reading raw feeds, staging files and writing tables."""
