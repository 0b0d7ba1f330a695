"""vigilog: Spark jobs over the telemetry of a small price-lookup web service.

The service appends access lines, suspect lines, CPU samples and online-user
samples to text files; monitors post alerts and activity verdicts back to it;
it keeps request timings and upstream market snapshots.  This package turns
those landed files and tables into answers:

* which coin symbols are requested most (batch and streaming),
* which requests are cross-site scripting or SQL injection attempts
  (a multinomial naive Bayes model trained and applied as Spark aggregates),
* which CPU samples are out of the normal load band, alerting once each,
* whether the next five minutes of user activity will be busy or quiet,
* response-time statistics and market-quote lookups.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so the same code serves batch tables and micro-batches.
"""

__version__ = "0.1.0"
