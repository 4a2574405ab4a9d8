"""DataFrame operators: joins, cross-section features, fitted state and profiles."""
