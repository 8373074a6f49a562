"""Load gold documents into indices, infer field mappings and maintain the indices."""
