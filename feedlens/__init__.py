"""feedlens: product analytics for social-network event logs on Apache Spark.

The library turns two append-only logs, the post feed (views and likes) and the
messenger (messages sent), into the tables a product team reads every day:
a daily activity cube, KPI reports, fifteen-minute anomaly alerts, data-quality
audits and profiles, retention cohorts, drop diagnoses and experiment
statistics.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.

Subpackages:

* ``sources``   schemas, readers and idempotent writers of the tables
* ``functions`` column expressions and statistical formulas shared by operators
* ``operators`` the analytics, one module per family
* ``plans``     jobs that read a folder of tables and run one analysis
* ``streaming`` Structured Streaming forms of ingest, bucket metrics and alerts
"""

__version__ = "0.1.0"
