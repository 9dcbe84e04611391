"""Model quality metrics for stored scores, and feature drift."""
