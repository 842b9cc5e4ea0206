"""Generic DataFrame operators: top-1 per key, ordered chains, as-of joins, row ids, checks."""
