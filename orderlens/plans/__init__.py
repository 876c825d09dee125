"""Whole jobs and named analytics assembled from the operators."""
