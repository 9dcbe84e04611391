"""Customer aggregates, behaviour over time and link analysis."""
