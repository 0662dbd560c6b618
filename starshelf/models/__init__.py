"""Similarity, graph and prediction jobs built on the stored ratings."""
