"""Training-data operators: cleaning, deduplicating, mixing and encoding large text corpora."""
