"""Utilities for reading input tables and CSV files, and for publishing results."""
