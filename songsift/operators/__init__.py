"""DataFrame operators: corpus shaping, profiling, features, model and results."""
