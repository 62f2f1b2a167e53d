"""Approximate queries using bounded-size sketches, for cases where an exact result would require a full shuffle."""
