"""DataFrame-to-DataFrame operators of the log jobs."""
