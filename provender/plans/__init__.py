"""Report plans assembled from the operators."""
