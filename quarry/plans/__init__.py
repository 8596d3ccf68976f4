"""The jobs, one module per data set.

Each module holds report functions of DataFrames, ``*_job(spark, tables_dir)``
wrappers that read the tables they need, and ``*_SQL`` statements that state
the expected result for tests. Modules: ``census``, ``logs``, ``hr``,
``calls``, ``flights``, ``devices``, ``candy``, ``blogs``, ``text``,
``numbers`` and ``media``.
"""
