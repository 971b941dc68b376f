"""Hashes of all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STRETCH = 1 << 22  # bytes of text handled at once; a longer text is still handled whole
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_AROUND = np.isin(np.arange(256), list(b".,;:!?\"'()"))
# Keeps the first 0 to 8 bytes of a little-endian number.
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def hash_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """An array of 64-bit hashes per text, one for each word; null texts have none.

    Words are divided by ASCII white space. ASCII letter case and punctuation
    around words don't count.
    """
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, ends, content = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + STRETCH, side="right")) - 1)
        bounds = ends[first : last + 1] - ends[first]
        body = content[int(ends[first]) : int(ends[last])].to_pybytes() if bounds[-1] else b""
        yield from _hash_words(body.lower(), bounds)
        first = last


def _hash_words(body: bytes, bounds: np.ndarray) -> list[np.ndarray]:
    letters = np.frombuffer(body + bytes(8), np.uint8)
    # Eight bytes from every place on, as one number.
    eights = np.ndarray(len(body) + 1, "<u8", letters, strides=(1,))
    dark = ~_WHITE[letters[: len(body)]]
    edge = np.zeros(len(body) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(dark & (edge[:-1] | ~np.append(False, dark[:-1])))
    stops = np.flatnonzero(dark & (edge[1:] | ~np.append(dark[1:], False))) + 1
    places = np.searchsorted(starts, bounds)
    for side, step, at in ((starts, 1, 0), (stops, -1, -1)):
        some = np.arange(len(starts))
        while len(some := some[(starts[some] < stops[some]) & _AROUND[letters[side[some] + at]]]):
            side[some] += step
    left = stops - starts
    hashes = (left.astype(np.uint64) * _PRIME ^ (eights[starts] & _MASKS[np.minimum(left, 8)])) * _PRIME
    hashes ^= hashes >> np.uint64(29)
    some = np.flatnonzero(left > 8)
    starts += 8
    left -= 8
    while len(some):
        part = eights[starts[some]] & _MASKS[np.minimum(left[some], 8)]
        mixed = (hashes[some] ^ part) * _PRIME
        hashes[some] = mixed ^ (mixed >> np.uint64(29))
        starts[some] += 8
        left[some] -= 8
        some = some[left[some] > 0]
    hashes *= _PRIME
    hashes ^= hashes >> np.uint64(32)
    return np.split(hashes, places[1:-1])
