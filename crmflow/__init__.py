"""crmflow: retail CRM feed exchange and master-data repair on Apache Spark.

The library turns the routine data work of a retail CRM into DataFrame jobs:

* order export: pick the orders changed in a shifted five-minute window, render
  the four partner feeds (status, products, headers, discounts) and stamp the
  first export;
* order-line import: read the dropped ``Products`` files, classify each row and
  apply the matched ones to the order lines;
* catalog ingest: unpack dated ZIP archives, route their five feeds and stage
  the raw delimited rows;
* buyer XML staging: shred buyer documents into an all-text staging table and
  find the cities the lookup does not know;
* master-data repair: reference-aware deduplication, lookup consolidation,
  latest-value backfill and parent-to-child flag updates.

Operators are pure ``DataFrame -> DataFrame`` functions (``crmflow.operators``);
reading and writing sit at the edges (``crmflow.sources`` and
``crmflow.plans``); ``crmflow.streaming`` runs the incremental variants.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (ZIP and XML readers) are shipped by value,
# so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
