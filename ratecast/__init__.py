"""ratecast: a Spark-native rating predictor and the feature engineering behind it.

From tables of users, businesses, ratings, reviews, tips, photos and check-ins the
package derives profile, popularity, category, social and text-sentiment features,
fits boosted regression trees and item-based collaborative filters, scores
user/business pairs and evaluates the predictions. Every step is a DataFrame or
MLlib operation, so the work stays distributed from the Parquet scan to the sink.

Layout:
  sources    reading and ingesting the source tables, file sinks
  functions  Column expressions shared by the operators
  operators  DataFrame -> DataFrame building blocks
  plans      whole jobs over a folder of tables, one function per job
  streaming  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
