"""Product assortments of markets and provinces: coverage, changes over time and similarity."""
