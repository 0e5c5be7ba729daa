"""An FM-index over the word sequences of one shard, with search vectorized across queries.

The text itself is not stored. Its Burrows-Wheeler transform is held in a pointerless wavelet tree
(Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). Matching statistics follow Ohlebusch, Gog
and Kügel, "Computing matching statistics and maximal exact matches on compressed full-text
indexes", 2010.

The suffixes that start with a pattern form an interval of suffix array rows. Its *edge* is the
boundary with the larger longest common prefix (LCP) value. No other such interval has the same edge
on the same side, so an interval's minimum owner and its parent interval are both indexed by edge.
"""

import numpy as np

from skyledger.llm.words import expand_ranges


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit, with ranks every 64 bits."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in range(int(values.max()).bit_length()):
            ones = (values & 1 << bit) != 0
            padded = np.concatenate([ones, np.zeros(64 - len(ones) % 64, bool)])
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.bitwise_count(blocks)
            block_ranks = np.cumsum(counts, dtype=np.int64) - counts
            self._levels.append(
                (blocks, block_ranks, len(ones) - np.count_nonzero(ones))
            )
            values = np.concatenate([values.compress(~ones), values.compress(ones)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each symbol's interval, given as a row of starts and a row of ends, to the leaves.

        The leaves are sorted, so this performs one step of backward search.
        """
        for bit, (blocks, block_ranks, zero_count) in enumerate(self._levels):
            block_idx = positions >> 6
            lower_bits = blocks.take(block_idx) << (64 - (positions & 63)).view(
                np.uint64
            )
            ones = block_ranks.take(block_idx) + np.bitwise_count(lower_bits)
            zeros = positions - ones
            positions = zeros + ((zero_count + ones - zeros) & -(symbols >> bit & 1))
        return positions


class FMIndex:
    """An index of the sequences `symbols[bounds[i]:bounds[i + 1]]`, each owned by `owners[i]`.

    Symbols are non-negative integers, and owners are integers in `[0, owner_count)`.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owners: np.ndarray,
        owner_count: int,
    ):
        # Terminate each sequence with a unique sentinel so matches cannot span sequences.
        self._shift = len(owners)
        text = np.insert(
            symbols.astype(np.int32) + self._shift, bounds[1:], range(self._shift)
        )
        suffixes, self._common = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        owners = np.repeat(
            owners.astype(np.min_scalar_type(owner_count)), np.diff(bounds) + 1
        )
        scans = [
            _scan_lcp_intervals(self._common, owners[suffixes], step)
            for step in (-1, 1)
        ]
        self._smaller, self._lowest_owner = map(np.stack, zip(*scans, strict=True))

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query, among
        sequences whose owner is below the query's limit. Queries must use the index's alphabet.
        """
        statistics = np.zeros(len(symbols), np.int64)
        symbols = symbols.astype(np.int64) + self._shift
        root_interval = np.array([[0], [len(self._common) - 1]])
        query_idx = np.flatnonzero(np.diff(bounds))
        position = bounds[query_idx + 1] - 1
        length = np.zeros(len(query_idx), np.int64)
        rows = np.repeat(root_interval, len(query_idx), axis=1)
        while len(query_idx):
            extended = self._transform.descend(symbols[position], rows)
            is_below_limit = (
                self._lowest_owner[self._side_and_edge(extended)]
                < owner_limits[query_idx]
            )
            is_match = (extended[0] < extended[1]) & is_below_limit
            rows = np.where(is_match, extended, rows)
            length += is_match

            # If a match cannot be extended to the left, shorten it from the right until it has more
            # occurrences (its parent interval), then retry the same position.
            needs_retry = ~is_match & (length > 0)
            retry_idx = np.flatnonzero(needs_retry)
            _, edge = self._side_and_edge(rows.take(retry_idx, axis=1))
            length[retry_idx] = parent_length = self._common[edge]
            rows[:, retry_idx] = np.where(
                parent_length > 0, self._smaller.take(edge, axis=1), root_interval
            )

            statistics[position] = length
            position -= ~needs_retry
            is_active = position >= bounds[query_idx]
            query_idx = query_idx[is_active]
            position = position[is_active]
            length = length[is_active]
            rows = rows.compress(is_active, axis=1)
        return statistics

    def long_matches(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, start, end) arrays for the matches of at least `min_length` symbols."""
        statistics = self.matching_statistics(symbols, bounds, owner_limits)
        query_idx, start = expand_ranges(
            np.zeros(len(owner_limits), np.int64), np.diff(bounds)
        )
        is_long = statistics >= min_length
        return query_idx[is_long], start[is_long], start[is_long] + statistics[is_long]

    def _side_and_edge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each interval lies before (0) or after (1) its edge, and that edge."""
        low, high = rows
        is_after = self._common[low] >= self._common[high]
        return is_after.view(np.uint8), np.where(is_after, low, high)


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    The LCP array is padded with a 0 at both ends.
    """
    size = len(text)
    suffixes = np.arange(size)
    keys = text
    ranks_by_level = []
    while True:
        # Each round leaves the next one's input nearly sorted, which a stable sort exploits.
        suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
        differs = np.diff(keys[suffixes]) != 0
        if differs.all():
            break
        rank = np.zeros(size, np.int32)
        width = 1 << len(ranks_by_level)
        rank[suffixes[1:]] = np.cumsum(differs, dtype=np.int32)
        ranks_by_level.append(rank)
        keys = rank.astype(np.int64) * size
        keys[:-width] += rank[width:]

    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp[rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]] += 1 << level
    return suffixes, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _scan_lcp_intervals(
    lcp: np.ndarray, owners: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from each row boundary in the direction of `step`, returning the nearest position with a
    smaller LCP value and the minimum owner up to the nearest position with a smaller or equal one.
    """
    nearest = np.clip(np.arange(len(lcp), dtype=np.int32) + step, 0, len(owners))
    min_owner = np.pad(owners, (0, 1) if step > 0 else (1, 0))
    positions = np.arange(len(lcp))
    while len(positions := positions[lcp[nearest[positions]] > lcp[positions]]):
        next_positions = nearest[positions]
        min_owner[positions] = np.minimum(
            min_owner[positions], min_owner[next_positions]
        )
        nearest[positions] = nearest[next_positions]
    positions = np.flatnonzero(lcp)
    while len(positions := positions[lcp[nearest[positions]] >= lcp[positions]]):
        nearest[positions] = nearest[nearest[positions]]
    return nearest, min_owner
