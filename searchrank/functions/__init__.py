"""Column expressions for features, labels and ranking metric terms."""
