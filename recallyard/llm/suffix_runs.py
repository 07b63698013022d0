"""Front coding and loser-tree merging for sorted runs of byte strings.

The strings of a run are stored as rows of a byte matrix. The merge uses the LCP-aware loser tree
from Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

import numpy as np
import pyarrow as pa

from recallyard.llm.words import binary_array


def sort_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix in lexicographic order."""
    rows = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    return np.argsort(rows, kind="stable")


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row; 0 for the first."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def front_encode(
    strings: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Encode each string as its LCP length with its predecessor in the run and its remaining bytes."""
    width = strings.shape[1]
    prefix_lengths = np.where(is_run_start, 0, common_prefix_lengths(strings))
    tails = binary_array(
        strings[np.arange(width) >= prefix_lengths[:, None]], width - prefix_lengths
    )
    return prefix_lengths, tails.cast(pa.binary())


def merge_runs(
    starts: list[int], prefix_lengths: list[int], tails: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated front-coded runs that begin at the indices in `starts`.

    Returns the string indices in sorted order and the corresponding LCP array. Each tree node
    stores the losing run and the LCP length of its head with the winner. Of two heads, the one with
    the longer LCP with the last output sorts first, so bytes are compared only when the LCP lengths
    tie, and only from that offset onward.
    """
    num_runs, width = len(starts), len(tails[0])
    cursors = list(starts)
    ends = [*starts[1:], len(tails)]
    heads = [tails[start] for start in starts]
    exhausted = -1
    to_int = int.from_bytes

    def compare_heads(
        left_run: int, right_run: int, known_lcp: int
    ) -> tuple[int, int, int]:
        left = to_int(heads[left_run][known_lcp:])
        right = to_int(heads[right_run][known_lcp:])
        pair_lcp = width - ((left ^ right).bit_length() + 7 >> 3)
        return (
            (left_run, right_run, pair_lcp)
            if left <= right
            else (right_run, left_run, pair_lcp)
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare_heads(
            *winners[2 * node : 2 * node + 2], 0
        )

    order, lcps = [], []
    run, lcp = winners[1], 0
    while lcp != exhausted:
        order.append(cursors[run])
        lcps.append(lcp)
        cursor = cursors[run] = cursors[run] + 1
        if cursor < ends[run]:
            lcp = prefix_lengths[cursor]
            heads[run] = heads[run][:lcp] + tails[cursor]
        else:
            lcp = exhausted
        node = num_runs + run
        while node := node >> 1:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = node_lcp, lcp
            elif node_lcp == lcp and exhausted < lcp < width:
                run, losers[node], loser_lcps[node] = compare_heads(
                    run, losers[node], lcp
                )
    return np.array(order), np.array(lcps)
