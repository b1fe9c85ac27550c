"""flowscope: Spark jobs for transaction networks and event tables.

The package cleans raw ledger exports, labels accounts by behaviour, extracts
the active cores of the payment graph, turns them into daily snapshot
matrices, decomposes those into principal components and relates the
components to a market price.  It also carries report jobs over code-hosting
exports, bike-share trips and a road-crash register.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
native expressions, so Catalyst can push filters, prune columns and plan the
shuffles.  ``flowscope.plans`` holds the end-to-end jobs that read raw tables
from a folder.
"""

__version__ = "0.1.0"
