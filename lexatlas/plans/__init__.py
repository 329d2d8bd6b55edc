"""Ready-to-run jobs: each reads the stored tables under a root folder and
calls the operators with a user's typical arguments.

Every job is a function ``(spark, root) -> DataFrame``.  Where a job's answer
can be stated in plain SQL, the module carries that SQL as a constant named
after what it computes; the tests run it in DuckDB over the same tables and
compare.
"""
