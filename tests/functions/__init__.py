"""Tests for :mod:`biotarn.functions`."""
