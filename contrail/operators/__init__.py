"""DataFrame-to-DataFrame operators over flight history and status records."""
