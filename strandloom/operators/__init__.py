"""Analysis operators: DataFrame transformations that process all samples at once."""
