"""DataFrame-in, DataFrame-out operators grouped by the job they serve."""
