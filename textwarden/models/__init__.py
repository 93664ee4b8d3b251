"""Binary classifiers over a ``features`` vector column, and model selection."""
