"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and its Nystroem approximation.

Two text windows are similar to the extent that they share three-letter subsequences, contiguous or
not. Each skipped letter applies a decay factor, so an inserted character only slightly lowers the
similarity, whereas it would break a substring match. Only the shortest occurrence of each
subsequence counts, so that repeated filler cannot dominate. The start and end of a window count as
letters. Windows with different topics have zero similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tantiem.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    segment_ids,
    concat_ranges,
)
from tantiem.llm.texts import utf8_bytes

GAP_DECAY = 0.9

_CODE_BITS, _SKIP_BITS = 24, 8
# Effectively unlimited: beyond this many skipped letters, the weight is lost to float precision.
ANY_GAP = 2**_SKIP_BITS - 1
_CHUNK_SIZE = 256


def make_window_batch(
    letters: pa.Array | Sequence[bytes], topics: np.ndarray | int = 0
) -> pa.RecordBatch:
    """Build a batch of windows with their ``letters`` (one byte per letter) and ``topic`` ID."""
    topics = np.broadcast_to(np.asarray(topics, np.int64), len(letters))
    return pa.record_batch(
        {"letters": pa.array(letters, pa.large_binary()), "topic": topics}
    )


class Landmarks:
    """Reference ``windows`` for the kernel. Subsequences skip at most ``most_skipped`` letters."""

    def __init__(self, windows: pa.RecordBatch, most_skipped: int = ANY_GAP) -> None:
        window_ids, codes, weights = _extract_subsequences(windows, most_skipped)
        order = np.argsort(codes, kind="stable")
        codes, self._counts = np.unique(codes, return_counts=True)
        self._codes, self._firsts = pa.array(codes), lengths_to_offsets(self._counts)
        self._landmarks = window_ids[order]
        self._weights = weights[order]
        self.windows = windows
        self._most_skipped = most_skipped

    def kernel(self, windows: pa.RecordBatch) -> np.ndarray:
        """Return window-by-landmark cosine similarities, squared to suppress weak matches."""
        window_ids, codes, weights = _extract_subsequences(windows, self._most_skipped)
        code_indices = np.asarray(pc.index_in(codes, self._codes).fill_null(-1))
        matched = np.flatnonzero(code_indices >= 0)
        counts = self._counts[code_indices[matched]]
        num_landmarks = len(self.windows)
        window_entries = np.repeat(matched, counts)
        landmark_entries = concat_ranges(self._firsts[code_indices[matched]], counts)
        flat_indices = (
            window_ids[window_entries] * num_landmarks
            + self._landmarks[landmark_entries]
        )
        cosines = np.bincount(
            flat_indices,
            weights[window_entries] * self._weights[landmark_entries],
            len(windows) * num_landmarks,
        )
        return np.square(cosines, dtype=np.float32).reshape(len(windows), num_landmarks)

    def project(self, windows: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(windows) @ coefficients`` without materializing the kernel matrix."""
        starts = range(0, max(len(windows), 1), _CHUNK_SIZE)
        return np.concatenate(
            [
                self.kernel(windows.slice(start, _CHUNK_SIZE)) @ coefficients
                for start in starts
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the projection to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.windows).astype(float)
        )
        return (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)


def _extract_subsequences(
    windows: pa.RecordBatch, most_skipped: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window ID, code and L2-normalized weight of each distinct subsequence."""
    padding, separator = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padded = pc.binary_join_element_wise(
        padding, windows["letters"], padding, separator
    )
    letters, bounds = utf8_bytes(padded)
    letters = letters.astype(np.int64) << _SKIP_BITS
    window_ids = segment_ids(np.diff(bounds))
    keys = []
    key_prefixes = window_ids << (_CODE_BITS + _SKIP_BITS) | letters << 16
    for skipped in range(min(most_skipped, np.diff(bounds).max(initial=3) - 3) + 1):
        last_offset = skipped + 2
        starts = np.flatnonzero(window_ids[:-last_offset] == window_ids[last_offset:])
        partial_keys = key_prefixes[starts] | letters[starts + last_offset] | skipped
        keys.append(
            (
                partial_keys | letters[starts + np.arange(1, last_offset)[:, None]] << 8
            ).ravel()
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[change_mask(keys >> _SKIP_BITS)]
    keys, weights = (
        keys >> _SKIP_BITS,
        (GAP_DECAY ** np.arange(most_skipped + 1))[keys & ANY_GAP],
    )
    window_ids = keys >> _CODE_BITS
    codes = np.asarray(windows["topic"])[window_ids] << _CODE_BITS | keys & (
        2**_CODE_BITS - 1
    )
    return (
        window_ids,
        codes,
        weights / np.sqrt(np.bincount(window_ids, weights**2))[window_ids],
    )
