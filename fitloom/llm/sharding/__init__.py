"""Sharded Parquet storage for corpora, and resharding with minimal data movement."""

from fitloom.llm.sharding.corpus import ShardedCorpus, stored_size
from fitloom.llm.sharding.resharding import Resharding, reshard

__all__ = ["Resharding", "ShardedCorpus", "reshard", "stored_size"]
