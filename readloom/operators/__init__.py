"""Platform analytics implemented as DataFrame transformations."""
