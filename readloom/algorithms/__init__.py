"""Domain-independent distributed set and graph algorithms."""
