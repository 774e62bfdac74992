"""Models for scoring hotel search results: elastic net, random forest and LambdaMART."""
