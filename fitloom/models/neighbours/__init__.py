"""Nearest-neighbour search and voting as spatially partitioned joins."""

from fitloom.models.neighbours.cells import BoxCells, VoronoiCells
from fitloom.models.neighbours.search import NeighbourSearch
from fitloom.models.neighbours.voting import tally

__all__ = ["BoxCells", "NeighbourSearch", "VoronoiCells", "tally"]
