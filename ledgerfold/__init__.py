"""ledgerfold: feature engineering and model evaluation as Spark DataFrame jobs.

The package turns raw relational histories (credit applications with their
loan histories, card transactions, grocery baskets, web sessions, question
texts and image masks) into one feature row per entity, leakage-free folds,
model scores and evaluation reports. Every job is a function from DataFrames
to a DataFrame, so Catalyst plans the whole chain and the work is spread over
the cluster's partitions.

Layout:
  sources    reading tables, typed CSV, JSON columns and writing outputs
  functions  column expressions (safe ratios, elapsed days, text cleaning, hashing)
  operators  reusable DataFrame operators (aggregation, encoding, splits, metrics, ...)
  plans      the named jobs built from the operators, one module per domain
  streaming  incremental versions of the ingest and daily revenue jobs
"""

__version__ = "0.1.0"
