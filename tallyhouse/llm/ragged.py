"""Variable-length lists stored in one flat array, so that NumPy operations can be vectorized over a whole batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose lists are stored contiguously in ``values``. List ``i`` has ``lengths[i]`` elements."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def concatenate(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        return cls(
            np.concatenate([arr.values for arr in arrays]),
            np.concatenate([arr.lengths for arr in arrays]),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(self.values)).astype(np.int32), self.values
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def owners(self) -> np.ndarray:
        """Return the index of the parent list of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``values``, which must be aligned with ``self.values``, per list. Empty lists sum to 0."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(values, self.starts[non_empty], dtype=dtype)
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], self.sums(mask, np.int64))

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths.take(indices)
        return Ragged(
            self.values.take(concat_ranges(self.starts.take(indices), lengths), axis=0),
            lengths,
        )

    def padded(self, pad_width: int, filler: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``pad_width`` fillers before, between and after the lists. Return the values and new start offsets."""
        starts = self.starts + pad_width * np.arange(1, len(self) + 1)
        shape = (len(self.values) + pad_width * (len(self) + 1), *self.values.shape[1:])
        values = np.full(shape, filler, self.values.dtype)
        values[concat_ranges(starts, self.lengths)] = self.values
        return values, starts
