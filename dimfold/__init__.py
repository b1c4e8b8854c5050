"""dimfold: dimensional and fact data modelling on Spark DataFrames.

The package turns raw warehouse tables and event logs into cumulative
dimensions, type-2 slowly changing dimensions, a property graph,
deduplicated fact tables, activity date lists and bitmaps, and monthly
metric arrays.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans it and the
work is spread over the cluster.

Layout:

* ``functions``  column expressions (tiers, bitmaps, clock text, JSON)
* ``operators``  schema-generic modelling operators
* ``sources``    table loading, declared schemas and table storage
* ``plans``      named jobs over the basketball, film and web tables
* ``streaming``  Structured Streaming forms of the web-activity loads
"""

__version__ = "0.1.0"
