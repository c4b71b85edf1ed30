"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary, learned from labelled
texts.  A word's probability in a language is the sum over all ways to cut it into pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwork.llm.pieces import public_pieces, sum_over_words
from batchwork.llm.tokens import BATCH_BYTES, batch_parts, tokenizer_path, word_tokenizer

# Letters, and signs for numbers such as ½ that are no digits.
WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# Labelled texts that a language is learned from at most (about; chosen by a hash of their ids).
TEXTS_PER_LANGUAGE = 2000
SMOOTHING = 0.5


def letter_runs(text: str) -> list[str]:
    """The runs of letters in ``text``."""
    found = WORDS.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE, tokenizer: str | None = None
                    ) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of every piece (row) in each of them (column).

    Rows without a language or text are not used.  Only counts per language and piece leave the
    cluster: at most vocabulary size times languages.
    """
    usable = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
                             ).filter("lang is not null and text is not null")
    share = usable.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("share"))
    unit = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    sample = usable.join(F.broadcast(share), "lang").filter(unit < F.col("share")).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path(tokenizer))
        for batch in (part for whole in batches for part in batch_parts(whole)):
            langs = batch.column("lang").dictionary_encode()
            ids, counts = encoder.encode(batch.column("text"))
            keys = np.repeat(langs.indices.to_numpy().astype(np.int64), counts) << 32 | ids
            found, times = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found >> 32)), pa.array((found & 0xFFFFFFFF)), pa.array(times)],
                names=["lang", "piece", "times"])
        encoder.forget()  # the worker may do other work next

    counted = sample.mapInArrow(count, "lang string, piece long, times long").groupBy("lang", "piece").agg(
        F.sum("times").alias("times")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((public_pieces(tokenizer).size, len(languages)), SMOOTHING)
    known = counted[counted["piece"] < len(counts)]
    counts[known["piece"], np.searchsorted(languages, known["lang"])] += known["times"]
    return languages, np.log(counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, languages: list[str], gain: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the language's probability among those learned.  A text without letters, or null,
    gets ``und`` and 0; so do all if no language was learned.  Columns of these names are replaced.
    """
    schema = docs.drop("lang_pred", "score").withColumns(
        {"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    names = schema.names

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = public_pieces(tokenizer)

        def score(words: pa.Array) -> np.ndarray:
            return np.hstack([np.ones((len(words), 1)), pieces.forward(words, gain, np.logaddexp)])

        for batch in batches:
            for part in batch_parts(batch, 4 * BATCH_BYTES):
                sums = sum_over_words(part.column(text_col), letter_runs, score)
                known = (sums[:, 0] > 0) & bool(languages)
                likely = sums[:, 1:] if languages else np.zeros((len(sums), 1))
                best = likely.argmax(axis=1)
                sure = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                lang = np.where(known, np.array(languages or [UNKNOWN], object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names[:-2]), pa.array(lang, pa.string()),
                     pa.array(np.where(known, sure, 0.0))], names=names)

    return docs.select(*names[:-2]).mapInArrow(identify, schema)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the rows that no model may learn from: one in ``folds``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
