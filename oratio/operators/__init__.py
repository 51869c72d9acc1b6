"""DataFrame-to-DataFrame building blocks of loads, checks and reports."""
