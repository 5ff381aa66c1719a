"""Token counts under a unigram subword vocabulary, with work shared in a trie.

A word's best segmentation extends the best ones of its beginnings. Distinct words are kept
in a trie whose nodes each hold the best score and token count of the letters up to there,
so a beginning that many words share is computed once per worker. The count at a word's
last node is kept for the word.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.tokenizer_files import tokenizer_path
from ledgerline.llm.words import CASED, split_words
from ledgerline.sources.tables import read_table

#: Marks the blank before a word.
BLANK = "▁"
#: A letter that no piece covers costs this much more than the rarest piece and counts as its bytes.
UNKNOWN_COST = 10.0
#: Nodes after which a worker starts a new trie.
TRIE_NODES = 1_500_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary file's pieces, which lie in order of frequency, by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class CountingTrie:
    """Words with the number of tokens of their most probable segmentation; of equals the one of fewer tokens."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_COST
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # score, and the tokens as a negative number
        self.words: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Tokens of a word with the blank before it."""
        if word not in self.words:
            if len(self.children) > TRIE_NODES:
                self.clear()
            self.words[word] = self._insert(BLANK + word.decode())
        return self.words[word]

    def _insert(self, letters: str) -> int:
        path = [0]
        for end, letter in enumerate(letters, 1):
            node = self.children[path[-1]].get(letter)
            if node is None:
                score, tokens = self.best[path[-1]]
                best = (score + self.unknown, tokens - len(letter.encode()))
                for start in range(max(0, end - self.longest), end):
                    own = self.scores.get(letters[start:end])
                    if own is not None:
                        score, tokens = self.best[path[start]]
                        best = max(best, (score + own, tokens - 1))
                node = self.children[path[-1]][letter] = len(self.children)
                self.children.append({})
                self.best.append(best)
            path.append(node)
        return -self.best[path[-1]][1]


@functools.lru_cache(maxsize=1)
def _trie(model_file: str) -> CountingTrie:
    return CountingTrie(piece_scores(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Words and tokens of each text.

    docs has doc_id and text; other columns are ignored. Words lie between blanks, each with a
    blank mark before it. Null texts and texts without words have no tokens. Rows that repeat
    a document are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model_file)
        for batch in slices(batches):
            words = split_words(batch["text"], CASED)
            codes, distinct = words.encoded()
            counts = np.fromiter(map(trie.count, distinct), np.int64, len(distinct))
            sums = np.append(0, np.cumsum(counts[codes])) if len(codes) else np.zeros(1, np.int64)
            columns = [batch["doc_id"], pa.array(np.diff(words.bounds)), pa.array(np.diff(sums[words.bounds]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
