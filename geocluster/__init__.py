"""Find where, and at what time of year, geotagged photos cluster.

The library cleans dirty photo CSV lines, scales location and time-of-year
features, runs reproducible k-means either over geographic distance in metres
or over space and a cyclic calendar, labels every photo with its nearest
centre, and writes the results as coordinates and readable dates.

Every job is a chain of DataFrame transformations planned by Catalyst:

* ``geocluster.functions``  -- Column expressions: number and time rules,
  distances, calendar arithmetic.
* ``geocluster.sources``    -- readers with explicit schemas (tables, text lines).
* ``geocluster.sinks``      -- text and table writers.
* ``geocluster.operators``  -- DataFrame -> DataFrame steps: cleaning, features,
  assignment, aggregation, seeding, convergence, the k-means loop, upserts.
* ``geocluster.plans``      -- whole jobs over a folder of tables.
* ``geocluster.streaming``  -- Structured Streaming ingest, labelling and
  centre updates.
"""

__version__ = "0.1.0"
