"""Distributed models that train without collecting the training data to the driver."""
