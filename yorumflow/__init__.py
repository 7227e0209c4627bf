"""Incremental marketplace-review ingestion on Spark.

Captured HTTP responses (HTML and JSON) from four marketplaces are turned into
one 15-column review record, filtered against each source's cutoff and
appended to a partitioned review store.  Everything is expressed as lazy
DataFrame plans; HTML bodies cross into Python only inside Arrow batches.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python tasks run this package's helpers; shipping them by value means
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
