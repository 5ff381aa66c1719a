"""Token ids of whole Arrow batches of texts, with each distinct piece of text encoded once.

The tokenizers used here split a text before they look up subwords, and always do so
before a blank that follows a non-blank, between a Latin letter or digit and ASCII
punctuation, and after a single line feed. So a text may be cut at those places,
distinct cuts encoded once per worker, and the ids put together again; they equal those
of encoding the text as a whole. Where the tokenizer lower-cases, A-Z is lower-cased first,
so that the start of a sentence makes no new pieces. Texts that hold a blank beyond ASCII or a special
token's string, either of which could span a cut, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerline.llm.words import text_bytes

#: Blanks beyond ASCII, and control characters that some patterns count as blanks.
WIDE_BLANKS = r"\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}"
#: Distinct pieces whose ids a worker keeps between batches.
KEPT_PIECES = 500_000

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_PUNCTUATION = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def _cuts(data: np.ndarray) -> np.ndarray:
    """True at each byte before which the text may be cut."""
    cut = np.zeros(len(data), bool)
    if len(data) < 3:
        return cut
    blank, previous = _BLANK[data], data[:-1]
    cut[1:] = (data[1:] == 32) & ~blank[:-1]
    cut[1:] |= _PUNCTUATION[data[1:]] & _ALNUM[previous]
    # letters from U+00C0 to U+00FF, whose first byte is C3; the signs for times and divided by are none
    latin = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    cut[2:] |= _PUNCTUATION[data[2:]] & latin
    cut[2:] |= ~blank[2:] & (data[1:-1] == 10) & ~blank[:-2]
    return cut


class BatchEncoder:
    """Encodes batches of texts with one tokenizer, or the one in a tokenizer file."""

    def __init__(self, tokenizer: Tokenizer | str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer) if isinstance(tokenizer, str) else tokenizer
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"[{WIDE_BLANKS}]", *(f"(?i:{s})" for s in special)])
        self.lower_cases = '"type":"Lowercase"' in self.tokenizer.to_str(pretty=False)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            coded = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            self.known.update(zip(part, (np.array(x.ids, "<u4").tobytes() for x in coded)))
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, each text's followed by end_id if there is one, and the texts' bounds in them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        data, bounds = text_bytes(texts)
        cut, original = _cuts(data), data
        if self.lower_cases:
            data = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)):
            cut[bounds[i] : bounds[i + 1]] = False
            if self.lower_cases:
                data[bounds[i] : bounds[i + 1]] = original[bounds[i] : bounds[i + 1]]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        ids = [*self._ids(coded.dictionary.to_pylist()), b"" if end_id is None else np.array([end_id], "<u4").tobytes()]
        # each text's pieces are followed by one more piece, which holds the end id
        after = np.searchsorted(starts, bounds[1:])
        codes = np.insert(coded.indices.to_numpy(zero_copy_only=False), after, len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lists = pa.LargeListArray.from_arrays(np.cumsum([0, *sizes]), np.frombuffer(b"".join(ids), "<u4"))
        position = np.cumsum(sizes[codes])
        ends = position[after + np.arange(len(after))] if len(after) else position
        return lists.take(pa.array(codes)).flatten().to_numpy(), np.append(0, ends)


@functools.lru_cache(maxsize=2)
def batch_encoder(tokenizer_file: str) -> BatchEncoder:
    """The worker's encoder for a tokenizer file; tasks that share the worker share what it knows."""
    return BatchEncoder(tokenizer_file)
