"""Token counts of whole texts under a unigram model of a public vocabulary.

Every distinct pre-token of a batch goes into a trie; the best segmentation of each shared prefix is
worked out once, and the number of tokens is kept where a pre-token ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwork.llm.pieces import public_pieces, sum_over_words
from batchwork.llm.tokens import BATCH_BYTES, batch_parts

# Contractions, runs of letters, single digits, and runs of anything else.
PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Pieces weigh by their rank in the vocabulary, as words do by Zipf's law.
RANK_OFFSET = 10
LONGEST_PIECE = 32


def fewer_or_likelier(current: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Of two (log probability, tokens), the likelier; of equally likely ones that with fewer tokens."""
    better = (other[:, 0] > current[:, 0]) | ((other[:, 0] == current[:, 0]) & (other[:, 1] < current[:, 1]))
    return np.where(better[:, None], other, current)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """``(id, n_pre_tokens, n_tokens)`` for every row of ``docs``.

    A pre-token's tokens are those of its likeliest segmentation into vocabulary pieces.  Letters are
    compared in lower case.  Null and blank texts have none.  ``tokenizer`` is a file that every worker
    can open; by default the worker's TOKENIZER_DIR has it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = public_pieces(tokenizer, LONGEST_PIECE)
        gain = np.stack([-np.log(np.arange(pieces.size) + RANK_OFFSET), np.ones(pieces.size)], 1)

        def score(words: pa.Array) -> np.ndarray:
            tokens = pieces.forward(words, gain, fewer_or_likelier)[:, 1]
            return np.stack([np.ones(len(words)), tokens], 1)

        for batch in batches:
            for part in batch_parts(batch, 4 * BATCH_BYTES):
                sums = sum_over_words(part.column("text"), PRE_TOKEN.findall, score).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy())],
                    names=["id", "n_pre_tokens", "n_tokens"])

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(count, "id long, n_pre_tokens long, n_tokens long").withColumnRenamed("id", id_col)
