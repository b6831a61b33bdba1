"""Dimension and fact operators: keys, lookups, dimension builders, checks, profiles, graphs."""
