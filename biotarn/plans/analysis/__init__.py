"""Lake-wide analyses: entity resolution, mergeable sketches and out-of-fold predictions."""
