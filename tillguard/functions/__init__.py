"""Row-level rules as Spark SQL expressions.

Each builder takes column names or SQL strings and returns a SQL string for ``selectExpr``, ``where``
or the helpers in ``expressions``. The expressions use only built-in functions, do not raise on invalid
values in ANSI mode, and do not depend on the session time zone or locale.
"""
