"""Column expressions: wall-clock time, validity rules, keys and measures."""
