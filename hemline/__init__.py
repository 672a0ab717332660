"""Spark jobs for recommending dresses by body group and occasion."""

__version__ = "0.1.0"
