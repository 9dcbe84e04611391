"""Tillguard: fraud scoring, case review and monitoring for wallet payments on Spark."""

__version__ = "0.1.0"
