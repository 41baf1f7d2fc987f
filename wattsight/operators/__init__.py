"""DataFrame operators: splits, scalers, encoders, neighbour search, metrics, scoring."""
