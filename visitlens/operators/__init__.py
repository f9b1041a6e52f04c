"""DataFrame-in, DataFrame-out operators over visit records."""
