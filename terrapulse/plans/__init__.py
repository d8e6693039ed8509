"""The named queries and preparation jobs.

Each query is a DataFrame function of its input tables plus a ``run_*``
function of (spark, data_dir) that reads the raw tables from a folder and
calls it. Where a query's result can be stated in plain SQL, the module keeps
that statement as a ``*_SQL`` constant; the tests compare the two.
"""
