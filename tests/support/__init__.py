"""Shared test utilities: synthetic input data and result comparison helpers."""
