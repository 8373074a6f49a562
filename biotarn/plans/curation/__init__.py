"""Curation jobs that transform raw bronze rows into silver metadata, and silver into gold search documents."""
