"""A run-length Burrows-Wheeler transform (BWT) index of the passages in one task, and their matching statistics.

The rows of the index are all suffixes in sorted order, and the BWT holds the symbol preceding each. Repeated text
produces long runs of one symbol. Only the runs are stored, with a suffix array sample at the end of each run (Gagie,
Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space", 2020).
Passages are streamed through the index backwards as in Boucher et al., "PHONI: Streamed Matching Statistics with
Multi-Genome References" (2021). Each passage is itself indexed, so its statistics are computed against the preceding
row (its "neighbour") to avoid self-matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickfolio.llm.batches import expand_ranges, lengths_to_offsets, find_run_starts

# Byte b is encoded as symbol b + 2. Symbols 0 and 1 are the end-of-text sentinel and the separator after each passage.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


@dataclass(frozen=True)
class RunLengthIndex:
    """The BWT runs and each passage's entry row. Neither the text nor its suffix array is stored.

    Stepping back one symbol (LF mapping) adds the run's shift to a row. Within a run, the preceding row shifts by the
    same amount and the match length grows by one. At a run's first row, the new neighbour is instead the sample from
    the end of another run.
    """

    longest: int
    run_rows: np.ndarray
    run_shifts: np.ndarray
    neighbour_samples: np.ndarray
    neighbour_matches: np.ndarray
    passage_starts: np.ndarray
    passage_lengths: np.ndarray
    passage_end_rows: np.ndarray

    @classmethod
    def build(cls, passages: Sequence[bytes], longest: int) -> "RunLengthIndex":
        """Build an index of ``passages``, with match lengths capped at ``longest`` bytes."""
        lengths = np.array([len(passage) for passage in passages], np.int64)
        starts = lengths_to_offsets(lengths + 1)
        text = np.append(np.full(starts[-1], _SEPARATOR, np.int16), np.int16(_END))
        text[expand_ranges(starts[:-1], lengths)] = np.frombuffer(
            b"".join(passages), np.uint8
        ) + np.int16(_FIRST_BYTE)
        suffixes, ranks = _build_suffix_array(text)

        bwt = text[suffixes - 1]
        run_rows = find_run_starts(bwt)
        run_lengths = np.diff(run_rows, append=len(text))
        first_samples = (suffixes[run_rows] - 1) % len(text)
        last_samples = (suffixes[run_rows + run_lengths - 1] - 1) % len(text)

        # The LF mapping sends the runs to contiguous row ranges, ordered by symbol.
        symbol_order = np.argsort(bwt[run_rows], kind="stable")
        lf_rows = np.empty_like(run_rows)
        neighbours = np.empty_like(run_rows)
        lf_rows[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]
        neighbours[symbol_order] = last_samples[np.roll(symbol_order, 1)]
        return cls(
            longest=longest,
            run_rows=run_rows,
            run_shifts=lf_rows - run_rows,
            neighbour_samples=neighbours,
            neighbour_matches=_common_prefix_lengths(
                text, first_samples, neighbours, longest
            ),
            passage_starts=starts[:-1],
            passage_lengths=lengths,
            passage_end_rows=ranks[starts[1:] - 1],
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan all passages backwards in lockstep, yielding positions, neighbour positions and match lengths.

        A position's neighbour has the longest common prefix with it among all lexicographically smaller suffixes.
        """
        longest_first = np.argsort(-self.passage_lengths, kind="stable")
        lengths = self.passage_lengths[longest_first]
        rows = self.passage_end_rows[longest_first]
        positions = self.passage_starts[longest_first] + lengths
        # Passage separators occupy consecutive rows, immediately after the end-of-text row.
        ends = self.passage_starts + self.passage_lengths
        neighbours = np.append(ends[-1:] + 1, ends[np.argsort(self.passage_end_rows)])[
            rows - 1
        ]
        lcp = np.zeros_like(rows)

        for n_active in np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))):
            rows = rows[:n_active]
            runs = np.searchsorted(self.run_rows, rows, "right") - 1
            is_run_start = self.run_rows[runs] == rows
            positions = positions[:n_active] - 1
            neighbours = np.where(
                is_run_start, self.neighbour_samples[runs], neighbours[:n_active] - 1
            )
            lcp = np.where(
                is_run_start,
                self.neighbour_matches[runs],
                np.minimum(lcp[:n_active] + 1, self.longest),
            )
            rows = rows + self.run_shifts[runs]
            yield positions, neighbours, lcp


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the rows that are still tied."""
    size = len(text)
    padded = np.append(text, np.full(_SYMBOLS_PER_KEY, _END)).astype(np.int64)
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : size + offset]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied_rows] = suffixes[tied_rows][order]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied_rows))
        ranks[sorted_suffixes] = np.repeat(tied_rows[group_starts], group_sizes)

        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_rows = tied_rows[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes, ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, longest: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions, capped at ``longest`` bytes."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(longest):
        symbols = text[left[active_pairs] + offset]
        active_pairs = active_pairs[
            (symbols == text[right[active_pairs] + offset]) & (symbols >= _FIRST_BYTE)
        ]
        lengths[active_pairs] = offset + 1
    return lengths
