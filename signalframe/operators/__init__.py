"""DataFrame-in, DataFrame-out operators of the signal system."""
