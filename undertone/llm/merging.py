"""Byte-pair encoding (BPE) merges using a heap and linked list, in O(n log n) for n symbols."""

from collections.abc import Callable, Hashable, Sequence
from heapq import heapify, heappop, heappush

MERGED_AWAY = -1
# Each worker's cache is cleared once it exceeds this many words (about 100 MB).
MEMO_ENTRIES = 2**19
MEMO_WORD_LENGTH = 64

# ``ranks[left][right]`` is the merge rank of a symbol pair. Lower ranks are merged first.
PairRanks = Sequence[dict[int, int]]


def merge_pairs(symbols: list[int], ranks: PairRanks, products: Sequence[int]) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no merge applies.

    Modifies ``symbols`` in place: the left symbol of each pair becomes ``products[rank]`` and the
    right becomes ``MERGED_AWAY``. Returns the number of merges.
    """
    size = len(symbols)
    next_index = list(range(1, size + 1))
    prev_index = list(range(-1, size))
    heap = [
        rank * size + left
        for left in range(size - 1)
        if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        symbol, right = symbols[left], next_index[left]
        if (
            symbol == MERGED_AWAY
            or right == size
            or ranks[symbol].get(symbols[right]) != rank
        ):
            # Stale heap entry: an earlier merge consumed one side of this pair.
            continue
        symbol = symbols[left] = products[rank]
        symbols[right] = MERGED_AWAY
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if before >= 0 and (rank := ranks[symbols[before]].get(symbol)) is not None:
            heappush(heap, rank * size + before)
        if after < size and (rank := ranks[symbol].get(symbols[after])) is not None:
            heappush(heap, rank * size + left)
    return n_merges


def map_with_cache(words: list[Hashable], cache: dict, func: Callable) -> list:
    """Apply ``func`` to each word, memoizing results in a size-bounded ``cache``."""
    if len(cache) > MEMO_ENTRIES:
        cache.clear()
    results = list(map(cache.get, words))
    for index, cached in enumerate(results):
        if cached is None:
            word = words[index]
            results[index] = func(word)
            if len(word) <= MEMO_WORD_LENGTH:
                cache[word] = results[index]
    return results
