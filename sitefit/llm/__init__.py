"""Preparing web-scale text for language-model training: filtering, deduplication, mixing,
tokenizing and packing documents, one operator per module, as Spark jobs."""
