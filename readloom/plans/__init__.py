"""Job entry points. Each passes tables from a data directory to operators and returns a DataFrame.

Every job is called as ``job(spark, data_dir, **parameters)``. Jobs that persist tables take
``out``, the root of their ``TableStore``; if it is omitted, the tables are written to scratch space
and last until the process exits. For each deterministic job, the ``sql`` directory holds a DuckDB
reference query that defines the expected result for the default parameters.
"""
