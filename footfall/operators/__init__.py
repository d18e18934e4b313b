"""Core algorithms, implemented as DataFrame transformations."""
