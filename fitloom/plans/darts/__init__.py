"""Predict who threw a dart from its landing position."""
