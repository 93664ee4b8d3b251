"""Row-level column expressions composed of built-in Spark functions."""
