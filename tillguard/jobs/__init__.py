"""Batch jobs that run operators and publish the results. Every job is safe to rerun."""
