"""Column expressions: calendar keys, demand rounding and error metrics."""
