"""Query plans: the four season reports, their intermediate tables, contract
checks, profiles of the source tables, and publishing.

Each module offers DataFrame-level functions (tables in, table out) and job
functions of ``(spark, folder)`` that read the season tables of ``folder``
with their declared schemas and return the result as a DataFrame.
"""
