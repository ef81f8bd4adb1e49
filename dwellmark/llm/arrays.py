"""Hashing and grouping NumPy arrays inside a task."""

import numpy as np
from xxhash import xxh64_intdigest

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Polynomial hashes modulo 2**64 have known collisions among long strings.
_MAX_POLYNOMIAL_LENGTH = 128
# Longer words are few, and are hashed one by one.
_MAX_CHAINED_LENGTH = 64
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that each of their bits is as good as any other."""
    values = (values ^ (values >> 30)) * np.uint64(_SPLITMIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_SPLITMIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def combine_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, each extended by one more hashed item."""
    return mix64(earlier * np.uint64(_GOLDEN_GAMMA) + following)


def hash_sequences(items: list[np.ndarray]) -> np.ndarray:
    """The hashes of short sequences, given those of their first items, of their second items and so on."""
    hashes = items[0].copy()
    for following in items[1:]:
        hashes *= np.uint64(_GOLDEN_GAMMA)
        hashes += following
    return mix64(hashes)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of mostly short spans of bytes. Reading eight bytes at a time, most words take a single step."""
    eights = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _MAX_CHAINED_LENGTH, 8):
        left = lengths[longer] - done
        following = eights[starts[longer] + done] & _BYTE_MASKS.take(left, mode="clip")
        hashes[longer] = combine_hashes(hashes[longer], following)
        longer = longer[left > 8]
    for index in longer:
        hashes[index] = xxh64_intdigest(data[starts[index] : ends[index]].tobytes())
    return hashes


class SpanHashes:
    """64-bit hashes of any spans of an array of bytes or code points, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._values = values
        terms = np.cumprod(np.full(len(values), _GOLDEN_GAMMA, np.uint64))
        terms *= values + np.uint32(1)
        self._sums = sizes_to_offsets(terms, np.uint64)
        self._unshift = np.cumprod(
            np.full(len(values) + 1, pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span from ``starts`` up to ``ends``."""
        hashes = mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])
        for index in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            hashes[index] = xxh64_intdigest(
                self._values[starts[index] : ends[index]].tobytes()
            )
        return hashes

    def rolling(self, length: int) -> np.ndarray:
        """A cheaper hash of every span of ``length``. Only its upper half is well mixed."""
        return (
            (self._sums[length:] - self._sums[:-length])
            * self._unshift[:-length]
            * np.uint64(_GOLDEN_GAMMA)
        )


def sizes_to_offsets(sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of the parts between these offsets, the number of its part."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


class HashGroups:
    """The positions of equal unsigned 64-bit hashes.

    Attributes:
        keys: the distinct hashes, ascending.
        order: all positions, by hash and then by position.
        offsets: where each hash starts in ``order``, followed by its length.
        sizes: how often each hash occurs.
    """

    def __init__(self, hashes: np.ndarray):
        # Sorting values is several times faster than sorting indexes, so the index rides in the low bits. The
        # stable sort then has only the few hashes to put right that agree in all the other bits.
        low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
        tagged = np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64))
        self.order = (tagged & low_bits).view(np.int64)
        ordered = hashes[self.order]
        if np.any(ordered[1:] < ordered[:-1]):
            self.order = self.order[np.argsort(ordered, kind="stable")]
            ordered = hashes[self.order]
        self.offsets = run_offsets(ordered)
        self.keys = ordered[self.offsets[:-1]]
        self.sizes = np.diff(self.offsets)

    def first(self, values: np.ndarray) -> np.ndarray:
        """The value at each group's first position."""
        return values[self.order[self.offsets[:-1]]]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """The total of the whole numbers at each group's positions."""
        return np.diff(sizes_to_offsets(values[self.order])[self.offsets])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Each group's value at all of its positions."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result


class HashIndex:
    """Finds hashes among ascending ``keys`` when most of them are absent."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        bits = max(len(keys).bit_length() + 4, 16)
        self._shift = 64 - bits
        self._taken = np.zeros(1 << bits, bool)
        self._taken[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are keys, and which keys they are."""
        positions = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        places = np.minimum(
            np.searchsorted(self._keys, hashes[positions]), len(self._keys) - 1
        )
        found = self._keys[places] == hashes[positions]
        return positions[found], places[found]
