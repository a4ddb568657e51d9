"""listing_lake: Spark jobs that turn captured web responses into clean listing tables.

Captured responses (JSON, XML and HTML bodies with their crawl context) go in;
deduplicated tables of job ads, companies, salaries, reviews, books and feed
posts come out, together with the crawl state (seed marks, repost state, seen
URLs) that the next harvest needs.  Every job is a DataFrame plan, so Catalyst
prunes columns, pushes filters into the parquet scan and picks join strategies.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (strict GBK decoding and the
# per-key streaming state functions) are shipped by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "tables"]
