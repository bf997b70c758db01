"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token ids, with random access."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderlake.llm.batches import lengths_to_offsets

# Storing a rule and its length costs four symbols, so a pair must be replaced more than four times to save space.
MIN_PAIR_FREQUENCY = 5
_FIRST_STEP_RULES = 256
_TABLE_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    ``symbols`` below ``first_rule`` are terminals (token ids); ``first_rule + i`` expands to the pair ``rules[i]``.
    ``lengths[i]`` is the number of ids that rule ``i`` expands to.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, using the rule lengths to skip symbols outside the range."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.symbols])
        end = offsets[-1] if end is None else min(end, offsets[-1])
        ids = np.empty(max(end - start, 0), "<u4")
        if not len(ids):
            return ids
        span = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, end),
        )
        symbols = self.symbols[span]
        positions = offsets[span] - start
        while len(symbols):
            is_terminal = symbols < self.first_rule
            ids[positions[is_terminal]] = symbols[is_terminal]
            (left, right), positions = (
                self.rules[symbols[~is_terminal] - self.first_rule].T,
                positions[~is_terminal],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + sizes[left]])
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
        return ids


def compress(ids: np.ndarray, first_rule: int, max_rules: int) -> Grammar:
    """Replace the most frequent adjacent pairs with new symbols until none saves space or the rule budget runs low.

    Recounting after every rule would be too slow, so each iteration replaces a batch of pairs, and the batch size
    grows fourfold each time. Where occurrences overlap, the more frequent pair takes precedence.
    """
    width = symbol_bytes(first_rule + max_rules)
    symbols = ids.astype(f"<u{width}")
    rules = np.empty((0, 2), symbols.dtype)
    sizes = np.ones(first_rule, "<u4")
    batch_size = _FIRST_STEP_RULES
    while (
        len(symbols) > MIN_PAIR_FREQUENCY
        and (remaining_rules := max_rules - len(rules)) > max_rules // 8
    ):
        pairs = symbols[1:].astype(f"<u{2 * width}") << 8 * width | symbols[:-1]
        top_pairs = _most_frequent_pairs(pairs, min(batch_size, remaining_rules))
        positions, ranks = _disjoint_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) >= MIN_PAIR_FREQUENCY
        if not is_used.any():
            break
        positions = positions[is_used[ranks]]
        ranks = ranks[is_used[ranks]]
        symbols[positions] = (len(sizes) + np.cumsum(is_used) - 1)[ranks]
        symbols = np.delete(symbols, positions + 1)
        added = top_pairs[is_used].view(symbols.dtype).reshape(-1, 2)
        rules = np.concatenate([rules, added])
        sizes = np.concatenate([sizes, sizes[added].sum(axis=1, dtype="<u4")])
        batch_size *= 4
    return Grammar(first_rule, rules, sizes[first_rule:], symbols)


def symbol_bytes(symbol_count: int) -> int:
    return 2 if symbol_count < 1 << 16 else 4


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    return unique_pairs[
        frequent_indices[np.argsort(-counts[frequent_indices], kind="stable")[:limit]]
    ]


def _disjoint_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping occurrences of ``candidates``, and the candidate index at each."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
            >> bits - _TABLE_BITS
        )

    # On a hash collision, keep the more frequent pair and defer the other to the next iteration.
    rank_table = np.full(1 << _TABLE_BITS, len(candidates), np.int32)
    np.minimum.at(
        rank_table,
        hash_to_slots(candidates),
        np.arange(len(candidates), dtype=np.int32),
    )
    ranks = rank_table[hash_to_slots(pairs)]
    positions = np.flatnonzero(ranks < len(candidates))
    positions = positions[candidates[ranks[positions]] == pairs[positions]]
    ranks = ranks[positions]

    # Within a run of identical symbols, break ties in favour of even positions.
    precedence = 2 * ranks + (positions & 1)
    overlaps = np.diff(positions) == 1
    is_selected = np.ones(len(positions), bool)
    is_selected[1:] &= ~(overlaps & (precedence[1:] > precedence[:-1]))
    is_selected[:-1] &= ~(overlaps & (precedence[:-1] > precedence[1:]))
    return positions[is_selected], ranks[is_selected]
