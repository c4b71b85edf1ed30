"""Unigram scores of words over the pieces of a public vocabulary, shared along a trie.

A word is its UTF-8 bytes and a closing blank.  Distinct words form a trie, built level by
level; the forward score of a prefix adds up or picks among the pieces it can end with, and is worked
out once for all words that share the prefix.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchwork.llm.shingles import STEP, U64, mix
from batchwork.llm.tokens import tokenizer_path

CLOSING = "</w>"
BYTE_KEYS = mix(np.arange(257, 513, dtype=U64))


def _shown_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(path: str) -> list[bytes]:
    """Bytes of every piece in a ``tokenizers`` file, by id; pieces that end a word end with a blank."""
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    shown = _shown_bytes()
    return [bytes(shown[c] for c in piece.removesuffix(CLOSING)) + b" " * piece.endswith(CLOSING)
            for piece in sorted(ids, key=ids.get)]


class Pieces:
    """Finds pieces by the hash of their bytes; all of them, or those of up to ``max_bytes`` bytes."""

    def __init__(self, pieces: list[bytes], max_bytes: int | None = None):
        self.size = len(pieces)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in range(1, (max_bytes or max(map(len, pieces))) + 1):
            ids = np.array([i for i, piece in enumerate(pieces) if len(piece) == length], np.int64)
            if len(ids):
                table = np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8).reshape(-1, length)
                keys = np.zeros(len(ids), U64)
                for column in table.T:
                    keys = keys * STEP + BYTE_KEYS[column]
                order = np.argsort(keys)
                self.by_length[length] = keys[order], ids[order]

    def forward(self, words: pa.Array, gain: np.ndarray, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
                ) -> np.ndarray:
        """One row of scores for each of the distinct ``words`` (binary, not null).

        A piece adds its row of ``gain`` to the score of what comes before it; ``merge``
        combines the scores of two ways to reach the same prefix.
        """
        order = pc.sort_indices(words).to_numpy()
        ordered = words.take(pa.array(order))
        offsets = np.frombuffer(ordered.buffers()[1], np.int32)[ordered.offset:ordered.offset + len(ordered) + 1]
        data = np.append(np.frombuffer(ordered.buffers()[2] or b"", np.uint8), np.uint8(0))
        sizes = np.diff(offsets) + 1  # with the closing blank
        result = np.empty((len(words), gain.shape[1]))
        longest = max(self.by_length)
        # Of the last levels: each node's score, its hash, and its parent's place in the level before.
        scores = deque([np.zeros((1, gain.shape[1]))], longest + 1)
        hashes = deque([np.zeros(1, U64)], longest + 1)
        parents: deque[np.ndarray] = deque(maxlen=longest)
        active, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        depth = 0
        while len(active):
            last = sizes[active] == depth + 1
            byte = np.where(last, 32, data[np.minimum(offsets[:-1][active] + depth, len(data) - 1)])
            key = node * 512 + byte * 2 + last
            first = np.concatenate(([True], key[1:] != key[:-1]))
            node = np.cumsum(first) - 1
            parents.appendleft(key[first] // 512)
            hashes.appendleft(hashes[0][parents[0]] * STEP + BYTE_KEYS[byte[first]])
            depth += 1
            score = np.full((int(node[-1]) + 1, gain.shape[1]), -np.inf)
            above, power = np.arange(len(score)), np.ones(1, U64)
            for length in range(1, min(depth, longest) + 1):
                above, power = parents[length - 1][above], power * STEP
                if length not in self.by_length:
                    continue
                keys, ids = self.by_length[length]
                wanted = hashes[0] - hashes[length][above] * power
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == wanted)
                score[hit] = merge(score[hit], scores[length - 1][above[hit]] + gain[ids[at[hit]]])
            scores.appendleft(score)
            result[order[active[last]]] = score[node[last]]
            active, node = active[~last], node[~last]
            if len(active):
                kept, node = np.unique(node, return_inverse=True)
                if len(kept) < len(score):
                    parents[0], hashes[0], scores[0] = parents[0][kept], hashes[0][kept], score[kept]
        return result


def sum_over_words(texts: pa.Array, find: Callable[[str], list[str]], score: Callable[[pa.Array], np.ndarray]
                   ) -> np.ndarray:
    """For each text, the sum of its words' rows of ``score``, each distinct word scored once.

    Words are what ``find`` returns for the lower-cased pieces between ASCII blanks; null is empty.
    """
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = pc.dictionary_encode(chunks.flatten())
    found = [find(chunk.lower()) for chunk in coded.dictionary.to_pylist()]
    words = pc.dictionary_encode(pa.array([word for row in found for word in row], pa.string()).cast(pa.binary()))
    rows = score(words.dictionary)[words.indices.to_numpy()]
    chunk_of = np.repeat(np.arange(len(found)), [len(row) for row in found])
    text_of = np.repeat(np.arange(len(texts)), np.diff(chunks.offsets.to_numpy()))
    chunk_at = coded.indices.to_numpy()
    return np.stack([
        np.bincount(text_of, np.bincount(chunk_of, column, len(found))[chunk_at], len(texts)) for column in rows.T], 1)


@lru_cache(maxsize=2)
def public_pieces(path: str | None = None, max_bytes: int | None = None) -> Pieces:
    """The pieces of a tokenizer file, by default from TOKENIZER_DIR; all, or those of up to ``max_bytes`` bytes."""
    return Pieces(vocabulary(tokenizer_path(path)), max_bytes)
