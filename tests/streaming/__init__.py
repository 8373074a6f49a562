"""Tests for :mod:`biotarn.streaming`."""
