"""Curate, index and search the metadata of a biobank's data lake on Apache Spark."""

__version__ = "0.1.0"
