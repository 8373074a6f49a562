"""Readers and writers for input tables, data lake files and job-managed tables."""
