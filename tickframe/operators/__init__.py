"""DataFrame-to-DataFrame operators over ticks, results and predictions."""
