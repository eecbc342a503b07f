"""taxiflow: trip analytics, demand forecasting and zone routing as Spark DataFrame jobs.

The package is organised by the kind of work:

* ``functions``  - column expressions (geodesy, calendar, tariffs, rounding);
* ``sources``    - table schemas, readers, sinks, schema recognition, run records;
* ``operators``  - DataFrame -> DataFrame operators (cleaning, zones, demand,
  profiling, series features, evaluation, graph and routing);
* ``ml``         - Spark ML models for demand and trip duration;
* ``streaming``  - Structured Streaming versions of cleaning and demand counting;
* ``plans``      - ready-to-run queries and jobs over a folder of tables.
"""

__version__ = "0.1.0"
