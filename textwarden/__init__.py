"""Fake-news and phishing detection as Spark jobs: load, clean, featurise, train, explain and serve."""

__version__ = "0.1.0"
