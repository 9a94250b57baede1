"""DataFrame-to-DataFrame operators: genres, posters, catalog, ratings and sketches."""
