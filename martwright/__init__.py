"""martwright: a PySpark engine for building, refreshing and querying a crime data mart.

The library stages records from two police record systems, quarantines and
repairs bad rows, upserts changes, assigns stable surrogate keys, loads and
audits a star schema, and answers hotspot, trend and resolution reports.
Everything is expressed with the DataFrame API so Catalyst plans it and the
same code runs on a laptop or a cluster.

Packages:

* ``functions``  - column expressions (title case, severity scores, dates, hashing)
* ``operators``  - table-agnostic operators (upsert, dense keys, quality split,
  constraint audits, type-2 history, top-k, densify)
* ``sources``    - declared source schemas, a versioned table store, text extracts
* ``plans``      - the crime mart: staging, cleaning, conforming, star schema, reports
* ``streaming``  - Structured Streaming jobs over the change feed
"""

__version__ = "0.1.0"
