"""Row-level functions used by the operators.

Most return Spark SQL expression strings for use in ``selectExpr``, ``where`` and ``expr``. Per-base
sequence processing uses NumPy on Arrow batches; see ``letters``.
"""
