"""Token ids of whole texts, encoding every distinct word once per task.

White space always ends a token of a word-level vocabulary, so the ids of a
text are the ids of its words, one after another. Words repeat far more often
than texts do, which makes a word the right unit to keep.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept per task. When full, the store starts anew; results do not depend on it.
MAX_WORDS = 600_000
#: Bytes of text handled at once, so that long texts do not pile up in memory.
SLICE_BYTES = 4_000_000
LATIN_LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
#: Latin letters, then full stops and commas: the letters are tokens of their own, and so are the marks.
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[.,]*$"


@lru_cache(maxsize=1)
def _tokenizers(path: str, changed: int):
    """The tokenizer of a file, and one for runs of lower-case Latin letters; the tasks of a process share them."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    whole = Tokenizer.from_file(path)
    # Normalising and splitting leave a run of lower-case Latin letters as it is: the model alone encodes it.
    letters = Tokenizer(whole.model)
    letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return whole, letters


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file of a lower-case vocabulary that drops white space."""

    def __init__(self, path: str):
        self._whole, self._letters = _tokenizers(path, os.stat(path).st_mtime_ns)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset where each text starts (one more at the end)."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        ids, starts = self._distinct(words.dictionary)
        codes = words.indices.to_numpy(zero_copy_only=False)
        del split, words
        ids, starts = runs(ids, starts, codes)
        return ids, starts[bounds]

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word starts (one more at the end)."""
        if len(self._starts) > MAX_WORDS:
            self._forget()
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, ".,")), "")
        rest = pc.if_else(plain, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        halves = np.empty(2 * len(words), np.int64)
        halves[::2] = self._look_up(stems.dictionary_encode(), 0)
        halves[1::2] = self._look_up(rest.dictionary_encode(), 1)
        ids, starts = runs(self._ids, self._starts, halves)
        return ids, starts[::2]

    def _forget(self) -> None:
        # The places of known words among the runs of ids, which start at these offsets.
        self._known: tuple[dict[str, int], dict[str, int]] = {}, {}
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.DictionaryArray, kind: int) -> np.ndarray:
        """Place of each word's ids; words that are new are encoded first."""
        known, distinct = self._known[kind], words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in known]
        tokenizer = self._whole if kind else self._letters
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            ids = [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            known.update(zip(some, range(len(self._starts) - 1, len(self._starts) - 1 + len(some))))
            ends = self._starts[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            self._starts = np.concatenate([self._starts, ends])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        places = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        return places[words.indices.to_numpy(zero_copy_only=False)]


def runs(ids: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` numbered ``which``, one after another, and where each of them starts (one more at the end)."""
    lengths = np.diff(starts)[which]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    where = np.repeat(starts[which] - ends[:-1], lengths)
    where += np.arange(ends[-1])
    return ids[where], ends


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges of rows with about ``most`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
    return zip(cuts, islice(cuts, 1, None))


def encoded_slices(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For rows of (doc_id, text): ids of documents, all their token ids, and where each document starts.

    Every document ends with ``end_id``. A null text counts as empty.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = TextEncoder(path)
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            ids, starts = encoder.encode(batch.column(1).slice(a, b - a))
            yield batch.column(0).slice(a, b - a), np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
