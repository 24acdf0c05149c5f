"""Bag-of-words classification of job titles."""
