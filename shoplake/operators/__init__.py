"""Reusable DataFrame operators: keyed selection, as-of lookups, skew-safe sequences,
ranking, grouped pandas aggregates, exact k-NN and graph algorithms."""
