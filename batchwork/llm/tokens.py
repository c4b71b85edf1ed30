"""Token ids of whole texts from a file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
BATCH_BYTES = 2 << 20
# Words of these letters only are one word to the tokenizer too; so many are tokenized as one text.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
JOINED_WORDS = 64
# A letter, and the punctuation that ends its word.
WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?#$%&*]+)(\s|$)"

PIECES = "id long, piece int, start long, length int, ids binary"


def batch_parts(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``size`` bytes, which bounds the working memory.

    Afterwards Arrow's unused memory goes back to the system, as workers are kept for later work.
    """
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default tokenizer file in this process's TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Tokenizes texts word by word and remembers the ids of words it has seen.

    Fits tokenizers that ignore case and white space, never join characters across white space, and
    treat runs of letters and runs of punctuation apart.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if PLAIN_WORD.fullmatch(word)]
        others = [word for word in words if not PLAIN_WORD.fullmatch(word)]
        ids, lengths = [], []
        for start in range(0, len(plain), JOINED_WORDS):
            joined = plain[start:start + JOINED_WORDS]
            found = self.tokenizer.encode(" ".join(joined), add_special_tokens=False)
            ids.append(found.ids)
            lengths.append(np.bincount(found.word_ids, minlength=len(joined)))
        for word in others:
            ids.append(self.tokenizer.encode(word, add_special_tokens=False).ids)
            lengths.append([len(ids[-1])])
        counts = np.concatenate(lengths).astype(np.int64)
        self.places.update(zip(plain + others, range(len(self.starts), len(self.starts) + len(words)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
        self.lengths = np.concatenate((self.lengths, counts))
        self.ids = np.concatenate((self.ids, *(np.array(row, np.uint32) for row in ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, and the number of ids of each; null is empty."""
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        texts = texts.fill_null("")
        # Fewer distinct words; a text that may name a special token has to stay as it is.
        even = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2\3")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, even))
        coded = pc.dictionary_encode(words.flatten())
        known = coded.dictionary.to_pylist()
        new = [word for word in known if word not in self.places]
        if new:
            self._learn(new)
        places = np.array([self.places[word] for word in known], np.int64)[coded.indices.to_numpy()]
        lengths = self.lengths[places]
        ends = np.concatenate(([0], np.cumsum(lengths)))[words.offsets.to_numpy()]
        return self.ids[ragged(self.starts[places], lengths)], np.diff(ends)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, size: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """``(id, piece, start, length, ids)``: every text's token ids, closed with ``end_id``.

    ``ids`` holds unsigned 32-bit little-endian integers.  A text of more than ``size`` ids is
    cut into pieces of ``size``; the last may be shorter.  Null and empty texts are just
    ``end_id``.  ``tokenizer`` is a file that every worker can open; by default the worker's
    TOKENIZER_DIR has it.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path(tokenizer))
        for batch in batches:
            for part in batch_parts(batch):
                ids, counts = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                of = np.repeat(np.arange(len(counts)), pieces)
                piece = ragged(np.zeros(len(counts), np.int64), pieces)
                length = np.minimum(counts[of] - piece * size, size)
                offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(piece * size),
                     pa.array(length.astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["id", "piece", "start", "length", "ids"])

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(cut, PIECES).withColumnRenamed("id", id_col)
