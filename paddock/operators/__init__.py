"""DataFrame operators: measures, encodings, splits, metrics, rankings,
exact order statistics and grid LOWESS."""
