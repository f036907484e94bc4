"""DataFrame-to-DataFrame operators of the trade-flow jobs."""
