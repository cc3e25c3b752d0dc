"""Named queries. Each takes a session and a directory of input tables, and returns a DataFrame.

Queries never modify their input. A query that runs a job does so on a branch of the tables in the
shared directory, and returns what the job published there. Constants ending in ``_SQL`` hold the
equivalent DuckDB queries; the tests check that both produce the same results.
"""
