"""A PySpark engine for movie-ratings analytics and feature-based recommendation."""
