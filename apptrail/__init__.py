"""apptrail: usage analytics and content recommendation for a school mobile app, on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``apptrail.sources``   - readers for the raw logs, the message feed and the stored tables;
* ``apptrail.functions`` - column expressions shared by the operators (time parsing, rates, ...);
* ``apptrail.operators`` - the reports, segments, navigation metrics and recommenders;
* ``apptrail.plans``     - the scheduled jobs that run operators and write report tables;
* ``apptrail.streaming`` - Structured Streaming versions of the feed collectors and recommender.
"""

DEFAULT_AS_OF = "2024-03-01"
