"""Collaborative-filtering rating prediction on Spark DataFrames.

The package predicts the star rating a user would give a business from a
log of earlier ratings.  Three methods are offered: alternating least
squares (ALS) matrix factorization, user-based Pearson nearest neighbors and
item-based Pearson nearest neighbors.  Unseen users and businesses fall back
to mean ratings.  Every step is a DataFrame-in, DataFrame-out operator so
that Catalyst plans the whole job and it runs distributed.

Layout:

- ``sources``: review log cleaning, raw comma-separated line parsing, writers.
- ``functions``: column expressions shared by the operators.
- ``operators``: ratings, requests, encoding, similarity, neighborhood, ALS,
  evaluation and profiling operators.
- ``plans``: end-to-end queries over a folder of tables, and the batch job.
- ``streaming``: Structured Streaming versions of ingest, means, matrix
  upserts, similarity refresh and request scoring.
"""

__version__ = "0.1.0"
