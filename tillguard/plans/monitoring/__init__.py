"""Monitoring dashboard, alerts and the summary report."""
