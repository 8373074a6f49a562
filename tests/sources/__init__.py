"""Tests for :mod:`biotarn.sources`."""
