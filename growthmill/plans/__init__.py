"""Analytics pipelines, one package per domain.

Each package has the same layout: modules of DataFrame transformations, ``report`` with the batch job that writes
their results, ``queries`` with one function per result that takes a session and a data directory, and ``sql`` with
the DuckDB reference queries that the tests compare against.
"""

import datetime as dt

# Default reporting date for queries and jobs. The CLI uses the current date instead.
REPORTING_DAY = dt.date(2025, 2, 20)

DEFAULT_SEED = 42
