"""Tests for :mod:`biotarn.plans`."""
