"""Words of whole Arrow batches of texts, split and counted without a Python step per word.

A byte table maps every byte of the UTF-8 text, so lower-casing A-Z and dropping
separators is one lookup over the batch's data buffer. Bytes of characters beyond
ASCII are never separators. Null texts have no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 32


def _table(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = SPACE
    return table


#: Words end at blanks only: [^\x20\x09-\x0D]+ of the lower-cased text.
BLANK_SEPARATED = _table(bytes(range(0x09, 0x0E)))
#: The same with case kept.
CASED = np.where(np.isin(np.arange(256), range(0x09, 0x0E)), SPACE, np.arange(256)).astype(np.uint8)
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
LETTERS_AND_DIGITS = _table(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """The words of a batch, in order: text i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray  # the words' bytes, one after the other
    offsets: np.ndarray  # word j is data[offsets[j]:offsets[j + 1]]
    starts: np.ndarray  # first byte of each word in the batch's text buffer
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def encoded(self) -> tuple[np.ndarray, list[bytes]]:
        """Each word's number among the batch's distinct words, and those words."""
        buffers = [None, pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.data)]
        coded = pa.Array.from_buffers(pa.binary(), len(self), buffers).dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's UTF-8 bytes and the offsets of its texts, or binary values, in them; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray = BLANK_SEPARATED) -> Words:
    """Split every text of the batch into normalised words."""
    data, bounds = text_bytes(texts)
    data = table[data]
    return marked_words(data, data != SPACE, bounds)


def marked_words(data: np.ndarray, inside: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts that lie in `data` between `bounds`; `inside` tells which bytes belong to words."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    kept = data[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(kept))
    return Words(kept, offsets, starts, np.searchsorted(starts, bounds))


def lower_texts(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lower-cased and all else unchanged; null becomes empty."""
    data, bounds = text_bytes(texts)
    lowered = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(lowered)]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
