"""DataFrame transformations that derive rank distances from the source tables."""
