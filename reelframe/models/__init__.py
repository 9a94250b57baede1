"""MLlib models: genre-from-poster forest and ALS recommender."""
