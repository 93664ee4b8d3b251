"""End-to-end pipelines that score raw text: cleaning, featurisation and a classifier, saved and loaded together."""
