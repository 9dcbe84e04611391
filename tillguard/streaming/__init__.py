"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one location and resumes from there. Output is
committed by batch id, so writes are idempotent when a micro-batch is replayed after a failure.
"""
