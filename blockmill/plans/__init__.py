"""Predefined queries. Each takes a session and a `Dataset` directory, and returns a DataFrame.

Queries never modify that directory. Those that land, load or repair data write to scratch storage
and return the data read back from it. Where a result can be expressed in SQL, `sql/<query>.sql`
provides a DuckDB reference implementation that is independent of the Spark code.
"""
