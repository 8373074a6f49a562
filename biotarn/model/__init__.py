"""Domain model for the data lake: targets, events, descriptors, study samples and rejections.

Each concept is defined once here, and the jobs in :mod:`biotarn.plans` build on these definitions.
"""
