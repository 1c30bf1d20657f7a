"""DataFrame operators: features, labels, fitted encodings, splits, metrics and profiles."""
