"""skillpulse: daily technology-demand analytics for job-board feeds, built on Spark.

The library reads landed responses of two job boards, validates and normalizes their
posting records, keeps an idempotent daily snapshot history per board, matches posting
tags against a technology dictionary and reports daily demand per technology.

Every operator is a ``DataFrame -> DataFrame`` function; only the readers in
``skillpulse.sources`` and the jobs in ``skillpulse.plans`` touch storage.
"""

__version__ = "0.1.0"
