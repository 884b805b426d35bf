"""DataFrame-in, DataFrame-out operators over the history tables."""
