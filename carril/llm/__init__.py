"""Training-data preparation: duplicate detection, filtering, tokenizing, packing and formatting."""
