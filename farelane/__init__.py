"""farelane: customer purchase analytics for intercity bus-ticket sales on Spark.

The library turns a raw export of ticket purchases into cleaned, pseudonymized
trip legs, per-customer recency / frequency / monetary features, outlier fences
and k-means segments, rule-based repurchase flags, point-in-time history
features, next-route and days-to-next models, and per-segment profiles.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations, so that the work is planned by
Catalyst and runs distributed; models use ``pyspark.ml``.

Sub-packages:

* ``farelane.sources``   - reading the purchase export and stage tables, writing outputs
* ``farelane.functions`` - column expressions (timestamps, whole days, prices, routes)
* ``farelane.operators`` - the operators: cleaning, pseudonyms, customer features,
  history windows, quantiles, segments, profiles, training and metrics
* ``farelane.plans``     - the four stages, the resumable full run and table-level jobs
* ``farelane.streaming`` - incremental versions of the legs and repurchase tables
"""

__version__ = "0.1.0"
