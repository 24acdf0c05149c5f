"""Plan transfers as a minimum-cost flow of bytes from source to destination shards, rounded to whole blocks."""

import numpy as np

# Blocks above this fraction of the mean capacity are assigned first, so that small blocks can balance the shards.
LARGE_BLOCK_SHARE = 0.02


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute the bytes to send between each pair of shards by successive shortest paths. All values are integers."""
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"The new shards hold {capacities.sum():,} bytes, but there are {supplies.sum():,}."
        )
    flow = np.zeros(costs.shape, np.int64)
    supplies = supplies.copy()
    capacities = capacities.copy()
    while supplies.any():
        src_shards, dst_shards = _shortest_augmenting_path(
            flow, supplies, capacities, costs
        )
        reverse_edges = src_shards[:-1], dst_shards[1:]
        bottleneck = min(
            supplies[src_shards[-1]], capacities[dst_shards[0]], *flow[reverse_edges]
        )
        flow[src_shards, dst_shards] += bottleneck
        flow[reverse_edges] -= bottleneck
        supplies[src_shards[-1]] -= bottleneck
        capacities[dst_shards[0]] -= bottleneck
    return flow


def _shortest_augmenting_path(
    flow: np.ndarray, supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Run Bellman-Ford on the residual network. Return the forward edges' sources and destinations, last edge first."""
    src_dist = np.where(supplies > 0, 0.0, np.inf)
    src_parent = np.full(len(supplies), -1)
    dst_dist = np.full(len(capacities), np.inf)
    dst_parent = np.full(len(capacities), -1)

    def relax(candidates: np.ndarray, dist: np.ndarray, parent: np.ndarray) -> bool:
        is_shorter = candidates.min(axis=1) < dist
        dist[is_shorter], parent[is_shorter] = candidates[is_shorter].min(
            axis=1
        ), candidates[is_shorter].argmin(axis=1)
        return is_shorter.any()

    while relax(src_dist + costs.T, dst_dist, dst_parent):
        relax(np.where(flow > 0, dst_dist - costs, np.inf), src_dist, src_parent)
    path = []
    dst = np.where(capacities > 0, dst_dist, np.inf).argmin()
    while dst >= 0:
        path.append((dst_parent[dst], dst))
        dst = src_parent[dst_parent[dst]]
    return np.array(path).T


def assign_blocks_to_shards(
    src_shards: np.ndarray, sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return each block's destination shard. Earlier blocks get the cheaper transfers; staying in place is cheapest.

    A block that fits none of the planned transfers falls back to the shard with the most free space,
    so any shard exceeds its capacity by less than one block.
    """
    assignments = np.full(len(sizes), -1)
    free_bytes = capacities.copy()
    is_large = sizes > LARGE_BLOCK_SHARE * capacities.mean()
    large_blocks = np.argsort(-sizes, kind="stable")[: is_large.sum()]
    for blocks in (large_blocks, np.flatnonzero(~is_large)):
        supplies = np.zeros(len(costs), np.int64)
        np.add.at(supplies, src_shards[assignments < 0], sizes[assignments < 0])
        flow = min_cost_flow(supplies, free_bytes.clip(0), costs)
        for block in blocks:
            src, size = src_shards[block], sizes[block]
            candidates = np.flatnonzero((flow[src] >= size) & (free_bytes >= size))
            if len(candidates):
                dst = candidates[costs[src, candidates].argmin()]
            else:
                unreserved_bytes = free_bytes - flow.sum(axis=0) + flow[src]
                dst = np.lexsort(
                    (unreserved_bytes, free_bytes >= size, free_bytes > 0)
                )[-1]
            assignments[block] = dst
            flow[src, dst] = max(flow[src, dst] - size, 0)
            free_bytes[dst] -= size
    return assignments
