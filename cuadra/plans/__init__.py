"""Business logic, one package per domain. Each module contains up to three kinds of function.

* A *rule* transforms DataFrames into a DataFrame without accessing a target store.
* A *job* takes ``source`` and ``target``, publishes tables and returns its control metrics.
* A *query* takes ``spark`` and ``data_dir`` and returns a result. A query that wraps a job runs it
  against a temporary target and returns the stored output.

Where a query can be expressed in SQL, its package has a DuckDB reference implementation in
``sql/<query>.sql``, and the tests compare the two results.
"""

from datetime import date

# Default processing date for the extracts, used when a query is not given one.
PROCESS_DATE = date(2025, 12, 15)
