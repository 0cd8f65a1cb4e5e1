"""Query functions for every job and report, taking a session and a directory of source tables.

Each returns a DataFrame. Job queries run the actual job against a temporary warehouse and read
the result from its output tables.

A ``<query>.sql`` file next to the modules provides a reference implementation in plain DuckDB SQL,
written for clarity over speed. The tests compare the two; see :mod:`loanatlas.queries.statements`.
"""
