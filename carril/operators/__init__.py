"""Generic relational operators over whole DataFrames."""
