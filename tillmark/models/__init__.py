"""Classifiers and embeddings, trained by Spark jobs and stored as tables."""
