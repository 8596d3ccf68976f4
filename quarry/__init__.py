"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is split by role:

* ``quarry.sources``   -- file, database and catalog readers and writers
* ``quarry.functions`` -- column expressions (text cleaning, parsing, dates)
* ``quarry.operators`` -- reusable ``DataFrame -> DataFrame`` operators
* ``quarry.plans``     -- the reports and ingestion jobs, one module per data set
* ``quarry.streaming`` -- Structured Streaming versions of the log and device jobs

Operators build lazy plans; group values that are joined back to their rows
are written to the shared folder first. No operator collects rows to the
Spark driver.
"""

__version__ = "0.1.0"
