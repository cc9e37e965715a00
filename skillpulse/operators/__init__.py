"""Operators: DataFrame-to-DataFrame transformations over postings, counts, keys and logs."""
