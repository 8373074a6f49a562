"""Ingest deliveries: land, unpack, list and validate raw files before curation."""
