"""Sales lead ranking by conversion probability."""
