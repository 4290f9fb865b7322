"""Student records delivered as raw CSV files with a codebook."""
