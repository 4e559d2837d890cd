"""Token ids of whole texts by a public tokenizer, each distinct chunk of text encoded once.

A byte-level tokenizer never joins the end of a word with the space before the next one, so a text can
be cut there and its pieces encoded on their own. Most pieces come up again and again; a worker keeps
their ids and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from salesgate.llm.tokens import span_hashes, text_blocks

#: Distinct pieces whose ids a worker keeps. Beyond it, the worker starts anew.
KEPT = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: Bytes that begin a character outside ASCII which may be white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a text can be cut: at single spaces between characters that are surely no white space."""
    at = np.flatnonzero(data[2:-1] == 32) + 2
    before, lead, after = data[at - 1], data[at - 2], data[at + 1]
    solid = np.where(before < 128, ~_SPACE[before], (lead >= 0xC3) & (lead < 0xE0))
    return at[solid & ~_SPACE[after] & ~_MAYBE_SPACE[after]]


#: How the byte-level tokenizers of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_signs() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself where it shows, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _quick_encoding(path: str):
    """A faster encoder with the same ids, or None when the file is not a plain byte-level BPE.

    Its merges must stand in the order of their ids, which is all that the faster library knows of them.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, split = settings["model"], settings.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    if model.get("type", "BPE") != "BPE" or not plain or settings.get("normalizer"):
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    signs, special = _byte_signs(), {t["content"] for t in settings.get("added_tokens", [])}
    ranks = {bytes(signs[c] for c in token): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("quick", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start : start + size] for every span, one after the other."""
    upto = np.cumsum(sizes)
    return values[np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, the first place of each, and which one stands at every place."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    edge = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    where = np.empty(len(values), np.int64)
    where[order] = np.cumsum(edge) - 1
    return ordered[edge], order[edge], where


class Encoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        self._special, self._quick = special, _quick_encoding(path)
        self.vocabulary = max(vocabulary.values()) + 1
        self._lengths = np.zeros(self.vocabulary, np.int64)
        for token, number in vocabulary.items():
            # A byte-level vocabulary writes one character for each byte.
            self._lengths[number] = len(token.encode()) if token in special else len(token)
        self._forget()

    def _forget(self) -> None:
        """Known pieces lie in lists of falling size: their hashes, sorted, and where the ids of each stand."""
        self._lists: list[tuple[np.ndarray, np.ndarray]] = []
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start and number of ids of each piece, which pieces are new)."""
        places, new = np.empty((len(hashes), 2), np.int64), np.arange(len(hashes))
        for known, where in self._lists:
            at = np.searchsorted(known, hashes[new])
            found = known[np.minimum(at, len(known) - 1)] == hashes[new]
            places[new[found]] = where[at[found]]
            new = new[~found]
        return places, new

    def _keep(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add a list and merge the smallest ones, so that each piece is moved a few times only."""
        self._lists.append((hashes, places))
        while len(self._lists) > 1 and len(self._lists[-2][0]) < 4 * len(self._lists[-1][0]):
            last, merged = self._lists.pop(), self._lists.pop()
            merged = [np.concatenate(pair) for pair in zip(merged, last, strict=True)]
            order = np.argsort(merged[0], kind="stable")
            self._lists.append((merged[0][order], merged[1][order]))

    def _ids_of(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode()
        # Newer characters may be letters to one library and signs to the other; old alphabets are not.
        if self._quick and data.max() < 0xE0 and not any(token in text for token in self._special):
            return np.array(self._quick.encode_ordinary(text), np.uint32)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode pieces that stand one after the other, as one text, and cut the ids where each ends."""
        ids = self._ids_of(pieces)
        upto = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum(sizes)) + 1
        return self._placed(ids, np.diff(upto, prepend=0))

    def _placed(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Keep the ids of several pieces and return where those of each stand."""
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
        self._ids[self._used : self._used + len(ids)] = ids
        places = np.stack([self._used + np.cumsum(counts) - counts, counts], axis=1)
        self._used += len(ids)
        return places

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them; null is empty."""
        found, counts = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_blocks(column):
            if sum(len(known) for known, _ in self._lists) > KEPT:
                self._forget()
            cut = np.zeros(len(data) + 1, bool)
            cut[_cuts(data)] = True
            begins = cut.copy()
            begins[offsets[:-1]] = True
            starts = np.flatnonzero(begins[:-1])
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes, first, where = _distinct(span_hashes(data, starts, ends)[0])
            places, new = self._find(hashes)
            if len(new):
                begin, end = starts[first[new]], ends[first[new]]
                # Between two cuts, or from a cut to a visible ASCII sign, a piece can stand next to others like it.
                last = data[end - 1]
                free = cut[begin] & (cut[end] | (last > 32) & (last < 127))
                newer = np.concatenate([[0], np.cumsum(data >= 0xE0)])
                old = newer[begin] == newer[end]
                for group in (free & old, free & ~old):
                    if group.any():
                        sizes = (end - begin)[group]
                        places[new[group]] = self._learn(_gathered(data, begin[group], sizes), sizes)
                if not free.all():
                    alone = [self._ids_of(data[b:e]) for b, e in zip(begin[~free], end[~free], strict=True)]
                    places[new[~free]] = self._placed(np.concatenate(alone), np.array([len(ids) for ids in alone]))
                self._keep(hashes[new], places[new].astype(np.int32))
            spans = places[where]
            found.append(_gathered(self._ids, spans[:, 0], spans[:, 1]))
            upto = np.concatenate([[0], np.cumsum(spans[:, 1])])
            counts.append(np.diff(upto[np.searchsorted(starts, offsets)]))
        return np.concatenate(found), np.cumsum(np.concatenate(counts))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)
