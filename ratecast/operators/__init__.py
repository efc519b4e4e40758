"""DataFrame -> DataFrame building blocks: records, profiles, counts, categories,
social features, sentiment, ratings, collaborative filtering, approximate
aggregates, audits and the rating model."""
