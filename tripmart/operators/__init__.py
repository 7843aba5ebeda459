"""Domain-independent operators: exact quantiles, graph algorithms and clustering."""
