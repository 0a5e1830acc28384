"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

SPACE = ord(" ")
BLOCK_BYTES = 2 * 2**20
LONG_WORD_BYTES = 32

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit values in which every input bit reaches every output bit."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive whole texts of about `BLOCK_BYTES`, which bounds the arrays made from them."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text) + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of `counts` in turn: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Words:
    """The words of texts whose only separator is the space. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        self._buffer = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(self._buffer, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def keep_only(self, words: np.ndarray) -> None:
        """Forget all but those words, to which `bounds` then no longer applies."""
        self.starts, self.lengths = self.starts[words], self.lengths[words]

    def bytes_at(self, positions: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each position, as one number. A space precedes and follows every word."""
        overlapping = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=1)
        return overlapping[positions] & LOW_BYTE_MASKS[np.minimum(counts, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        starts, lengths = self.starts, self.lengths
        hashes = splitmix64(self.bytes_at(starts, lengths)) + lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, LONG_WORD_BYTES, 8):
            hashes[longer] = splitmix64(
                hashes[longer]
                ^ self.bytes_at(starts[longer] + done, lengths[longer] - done)
            )
            longer = longer[lengths[longer] > done + 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self._buffer[starts[word] : starts[word] + lengths[word]]
            )
        return hashes


def shingle_sets(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words. A shorter text is one run, or none."""
    runs = [splitmix64(hashes)]
    for extra in range(1, width):
        runs.append(splitmix64(runs[-1][:-1] + hashes[extra:]))
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        extra = max(min(width, end - first) - 1, 0)
        ordered = np.sort(runs[extra][first : end - extra])
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
