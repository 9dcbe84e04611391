"""Predefined queries over a data folder containing the standard tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write to a new
scratch folder and return the job's output, so the data folder is never modified. Where a result
can be specified exactly, a ``.sql`` file of the same name provides the reference SQL for the tests.
"""
