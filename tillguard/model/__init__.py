"""The fraud classifier: features, training, scoring, persistence and model analysis."""
