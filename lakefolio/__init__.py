"""lakefolio: an ETF-portfolio lakehouse on Spark DataFrames.

Daily customer, cash and holdings snapshots and a raw market feed flow through
landing, bronze, silver and gold layers; gold answers valuation, allocation and
most-held-fund questions. Fund documents flow from extracted pages to chunks,
embeddings and similarity search. Every job is a DataFrame -> DataFrame
function; I/O sits at the edges (``lakefolio.sources``) and whole runs are
composed in ``lakefolio.plans`` and ``lakefolio.streaming``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs of this package are shipped to executors by value, so Python
# workers need not have the package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
