"""Tests for :mod:`biotarn.operators`."""
