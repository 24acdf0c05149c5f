"""Income prediction from country, region and city."""
