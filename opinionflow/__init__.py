"""Opinion measurement over streams of short texts, built on Spark.

The package turns landed review pages into a labelled corpus, trains a hashed
bag-of-words logistic regression on it, filters and scores social posts in
batch or with Structured Streaming, stores each post once and reports the
positive and negative share overall and over time.

Layout:

- ``functions``: column expressions (text cleaning, tokens, JSON envelopes,
  post times).
- ``sources``: readers and writers (landed tables, corpus files, topic logs,
  the document store).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: batch jobs that read the landed tables and compose operators.
- ``streaming``: Structured Streaming jobs over topic logs and feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
