"""Packing order for a multi-shard corpus: chains of sequences grow round-robin from one pool of unused documents."""

from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np

from findling.llm.arrays import lengths_to_offsets
from findling.llm.retrieval import CorpusIndex

# Each chain ends in a partial sequence. Longer chains need less padding but more passes over the index.
_SEQUENCES_PER_CHAIN = 64
# These bound the work per pass without dropping neighbours: a seed that exhausts its list is queried again.
_SEEDS_PER_PASS = 4096
_HITS_PER_PASS = 4 << 20
_FIRST_DEPTH = 1024
_LISTS_PER_CHAIN = 8


def plan_packing_order(
    index: CorpusIndex, sequence_tokens: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices in packing order and their token offsets in the concatenated sequences."""
    n_seeds = min(int(index.n_tokens.sum()) // sequence_tokens, len(index.keys))
    n_chains = min(
        max(n_shards, n_seeds // _SEQUENCES_PER_CHAIN),
        len(index.keys),
        _SEEDS_PER_PASS // 4,
    )
    chains = [array("q") for _ in range(n_chains)]
    for chain, _, doc_idx in build_chains(index, n_chains, sequence_tokens):
        chains[chain].append(doc_idx)
    positions, start = [], 0
    for doc_indices in chains:
        offsets = start + lengths_to_offsets(index.n_tokens[doc_indices])
        positions.append(offsets[:-1])
        start = offsets[-1] + -offsets[-1] % sequence_tokens
    return np.concatenate(chains), np.concatenate(positions)


def build_chains(
    index: CorpusIndex, n_chains: int, sequence_tokens: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily assign documents to chains, yielding the chain, seed and document index of each assignment.

    A chain's first document is its own seed. Every later one is its seed's top-ranked neighbour among all documents
    still unused. The document that fills a sequence seeds the next one. A chain grows until its seed has no fetched
    neighbour list, then waits for the next pass. The longest documents are the most likely seeds, so their lists
    are prefetched. Used documents are pruned from ``index`` in place, so it cannot be reused afterwards.
    """
    n_remaining, top_k = len(index.keys), _FIRST_DEPTH
    is_unused, longest_first = np.ones(n_remaining, bool), np.argsort(
        -index.n_tokens, kind="stable"
    )
    seeds, n_filled = [chain * n_remaining // n_chains for chain in range(n_chains)], [
        0
    ] * n_chains

    def extend_chain(
        chain: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        nonlocal n_remaining
        for doc_idx in map(int, candidates[is_unused[candidates]]):
            yield chain, seeds[chain], doc_idx
            is_unused[doc_idx], n_remaining = False, n_remaining - 1
            n_full, n_filled[chain] = divmod(
                n_filled[chain] + int(index.n_tokens[doc_idx]), sequence_tokens
            )
            if n_full:
                seeds[chain] = doc_idx
                return

    chain_queue, neighbours = deque(range(n_chains)), {}
    for chain in chain_queue:
        yield from extend_chain(chain, np.array([seeds[chain]]))
    while n_remaining:
        is_needed = is_unused.copy()
        is_needed[seeds] = True
        index.narrow_to(is_needed)
        n_lists = min(
            _LISTS_PER_CHAIN * n_chains,
            _SEEDS_PER_PASS,
            _HITS_PER_PASS // min(top_k, n_remaining),
        )
        active_chains = [chain_queue.popleft() for _ in range(min(n_chains, n_lists))]
        longest_first = longest_first[is_unused[longest_first]]
        prefetch = longest_first[: n_lists - len(active_chains)].tolist()
        neighbours = {
            i: neighbours[i]
            for i in prefetch
            if i in neighbours and is_unused[neighbours[i]].any()
        }
        queries = [seeds[chain] for chain in active_chains] + [
            i for i in prefetch if i not in neighbours
        ]
        neighbours.update(
            zip(queries, map(np.copy, index.best(np.array(queries), is_unused, top_k)))
        )
        for chain in active_chains:
            while seeds[chain] in neighbours:
                yield from extend_chain(chain, neighbours.pop(seeds[chain]))
        chain_queue.extend(active_chains)
        # Similar seeds exhaust each other's neighbour lists, so fetch more when most chains stall.
        if 2 * sum(
            seeds[chain] == seed for chain, seed in zip(active_chains, queries)
        ) > len(active_chains):
            top_k = min(2 * top_k, _HITS_PER_PASS)
        else:
            top_k = max(top_k // 2, _FIRST_DEPTH)
