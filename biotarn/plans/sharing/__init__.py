"""Prepare data for sharing outside the biobank: consent-filtered releases, subsets and masked copies."""
