"""Row-level helper functions.

Most helpers take and return Spark SQL expression strings for use with ``selectExpr``, ``where`` or
``F.expr``; these compile to built-in functions and run entirely in the JVM. ``arrow`` and ``distances``
support the few operations that run NumPy code in Python workers.
"""
