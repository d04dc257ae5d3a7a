"""DataFrame-to-DataFrame building blocks of the trending jobs."""
