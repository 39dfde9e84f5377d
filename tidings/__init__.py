"""tidings: financial-news sentiment analytics on Spark.

The package turns polled headline feeds and broker messages into a clean
headline archive, profiles a labelled corpus, trains and applies a TF-IDF
feed-forward sentiment classifier, and evaluates logged predictions.  Every
job is expressed with DataFrames, Spark ML stages and Structured Streaming so
that Catalyst plans it and the cluster scales it.

Sub-packages:

* ``functions``  column expressions (tokenisers, JSON decoding, vectors)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``sources``    tables, CSV corpus, feed transport, broker and table sinks
* ``plans``      named jobs of ``(spark, folder)`` that read the tables
* ``streaming``  long-running ingestion, scoring and live counts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
