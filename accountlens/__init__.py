"""accountlens: account analytics for B2B customer data on Spark.

Ingests CRM, web, product-usage and company-enrichment tables, maps them to a
canonical model, resolves people across sources, scores account health,
assigns segments and produces briefings, rankings and next best actions,
with data-quality checks along the way. Every operator is a function from
DataFrames to DataFrames; the jobs in :mod:`accountlens.plans` wire them to
tables on disk.
"""

__all__ = ["DEFAULT_AS_OF"]

import datetime as _dt

#: Reference date of the source data; every date-dependent job takes ``as_of``.
DEFAULT_AS_OF = _dt.date(2026, 3, 31)
