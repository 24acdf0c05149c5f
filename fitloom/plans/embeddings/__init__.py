"""Nearest-neighbour classification of high-dimensional feature vectors."""
