"""Discovery queries over indexed documents: dataset membership, measurements and data locations."""
