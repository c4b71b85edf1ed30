"""DataFrame-to-DataFrame jobs, one module per domain."""
