"""Token hashes of whole texts, computed on Arrow buffers.

The text operators compare, count or score tokens, never print them, so a token is a 64-bit hash
of its UTF-8 bytes. Hashing a column of texts in NumPy costs a few nanoseconds a byte; texts are
taken in cache-sized blocks, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once. A longer text is a block of its own.
BLOCK_BYTES = 1 << 18
#: Texts in a block at most.
BLOCK_TEXTS = 1 << 12

_ODD = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def _classes(separators: bytes, signs: bytes = b"") -> bytes:
    """A class per byte: 0 for separators, 2 for signs, 1 for all else."""
    return bytes(0 if b in separators else 2 if b in signs else 1 for b in range(256))


_SPACE = b"\t\n\x0b\x0c\r "
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

#: Words are what white space separates.
WORDS = _classes(_SPACE)
#: Words are runs of letters and digits; runs of other signs are tokens too.
WORDS_AND_SIGNS = _classes(_SPACE, _SIGNS)
#: Words are runs of letters and digits; all else only separates.
LETTERS = _classes(_SPACE + _SIGNS)

_LOWER = bytes(range(256)).lower()


def _first_bytes(text: str) -> np.ndarray:
    """The first three UTF-8 bytes of each character as a number, which keeps the order of characters."""
    return np.array([int.from_bytes(c.encode()[:3], "big") for c in text])


#: First and last characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = _first_bytes("\u0e01\u0eff\u1000\u109f\u1780\u17ff\u3005\u3007\u3041\u312f\u31a0\u9fff\uf900\ufaff\uff66\uff9f\U00020000\U0003ffff")
#: First and last signs that stand between their characters.
_UNSPACED_SIGNS = _first_bytes("\u3000\u3004\u3008\u3020\uff01\uff0f\uff1a\uff20\uff3b\uff40\uff5b\uff65")


def _within(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Whether each value lies in one of the ranges, given as first, last, first, last and so on."""
    return np.searchsorted(ranges[::2], values, "right") > np.searchsorted(ranges[1::2], values, "left")


def _split_unspaced(data: np.ndarray, kinds: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Mark each character of a script without spaces as a token; the classes without that script's signs."""
    at = np.flatnonzero(data >= 0xE0)
    codes = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
    signs = at[_within(codes, _UNSPACED_SIGNS)]
    kinds = kinds.copy()
    for k in range(3):
        kinds[signs + k] = 0
    alone = at[_within(codes, _UNSPACED)]
    for edges in (signs, signs + 3, alone, alone + 3 + (data[alone] >= 0xF0)):
        change[edges] = True
    return kinds


class TokenBlock(NamedTuple):
    """Tokens of consecutive texts; text i has tokens bounds[i] to bounds[i + 1].

    beginnings holds, for each prefix length asked for, a hash of that many first bytes.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    beginnings: list[np.ndarray]

    @property
    def owners(self) -> np.ndarray:
        """The text of each token, counted within the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the worker's next blocks."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _powers = tuple(
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
            for base in (_ODD, _INVERSE)
        )
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """A hash of data[start:end] for each span; the same bytes hash alike wherever they stand.

    Row 0 has the whole spans, the next rows their first bytes, by the lengths in ``prefixes``.
    """
    out = np.empty((1 + len(prefixes), len(starts)), np.uint64)
    done = 0
    while done < len(starts):
        origin = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(starts, origin + BLOCK_BYTES)))
        stop = int(ends[done:upto].max())
        powers, inverses = _powers_to(stop - origin)
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(np.take(_BYTE_VALUES, data[origin:stop]) * powers[: stop - origin], out=sums[1:])
        at, to = starts[done:upto] - origin, ends[done:upto] - origin
        base, back = sums[at], inverses[at]
        out[0, done:upto] = (sums[to] - base) * back
        for k, length in enumerate(prefixes, 1):
            out[k, done:upto] = (sums[np.minimum(at + length, to)] - base) * back + np.uint64(length)
        done = upto
    return mix(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null is empty."""
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data, offsets.astype(np.int64)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) of consecutive runs of texts, about BLOCK_BYTES each."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def token_blocks(
    column: pa.Array, classes: bytes, lower: bool = True, prefixes: tuple[int, ...] = (), split_unspaced: bool = False
) -> Iterator[TokenBlock]:
    """Hash the tokens of every text: the longest runs of bytes of one class other than 0.

    With ``split_unspaced``, each character of a script written without spaces is a token.
    """
    for first, data, offsets in text_blocks(column):
        kinds = _translate(data, classes)
        change = np.empty(len(data) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
        change[offsets] = True
        if split_unspaced and len(data) and data.max() >= 0xE0:
            kinds = _split_unspaced(data, kinds, change)
        real = kinds != 0
        starts = np.flatnonzero(change[:-1] & real)
        ends = np.flatnonzero(change[1:] & real) + 1
        hashes = span_hashes(_translate(data, _LOWER) if lower else data, starts, ends, prefixes)
        yield TokenBlock(first, np.searchsorted(starts, offsets), hashes[0], starts, ends, list(hashes[1:]))


def ngram_hashes(block: TokenBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of n tokens within a text."""
    owners, count = block.owners, len(block.hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    whole = owners[:count] == owners[n - 1 :]
    mixed = np.zeros(count, np.uint64)
    for k in range(n):
        mixed = mixed * _ODD + block.hashes[k : k + count]
    return mix(mixed[whole]), owners[:count][whole]


def indicators(block: TokenBlock, bits: int, longest: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of the distinct n-grams of 1 to longest tokens, hashed to 2**bits columns.

    The tokens' beginnings, where the block has them, count as further tokens.
    """
    owners = block.owners.astype(np.uint64) << np.uint64(bits)
    keys = [owners | (hashes >> np.uint64(64 - bits)) for hashes in block.beginnings]
    for n in range(1, longest + 1):
        hashes, owners = ngram_hashes(block, n)
        keys.append((owners.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    keys = np.concatenate(keys)
    keys.sort()
    keys = keys[np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))] if len(keys) else keys
    return (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64(2**bits - 1)).astype(np.int64)
