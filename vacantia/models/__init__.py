"""Models that infer attributes missing from postings, each evaluated on held-out data."""
