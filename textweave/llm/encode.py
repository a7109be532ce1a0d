"""Token ids of many texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from textweave.llm.words import LOWER, SPACED, split_words, worker_cache

#: Stands between words in one call of the tokenizer, which splits texts at it.
BREAK = "<|startoftext|>"
BATCH = 500


class WordEncoder:
    """Encodes white-space-separated words with a tokenizer that lower-cases text and never
    joins words across white space, so a text's ids are its words' ids in order.

    At most ``max_words`` distinct words are remembered; then the memory starts afresh.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.break_id = self.tokenizer.token_to_id(BREAK)
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int64)
        self.offsets = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint16)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        if any("<|" in w for w in words):
            return [np.array(e.ids, dtype=np.uint16) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lines = [BREAK.join(words[i:i + BATCH]) for i in range(0, len(words), BATCH)]
        out: list[np.ndarray] = []
        for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(e.ids, dtype=np.int64)
            breaks = np.flatnonzero(ids == self.break_id)
            starts, ends = np.append(0, breaks + 1), np.append(breaks, len(ids))
            out += [ids[a:b].astype(np.uint16) for a, b in zip(starts.tolist(), ends.tolist())]
        return out

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts data[bounds[i]:bounds[i + 1]] in a row, and each text's bounds in them."""
        if b"<|" not in data.tobytes():
            data = LOWER[data]
        words = split_words(data, bounds, SPACED)
        distinct, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > self.max_words:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(words.starts[sample[new]].tolist(), words.ends[sample[new]].tolist())
            found = self._encode_words([raw[a:b].decode("utf-8", "replace") for a, b in spans])
            first = len(self.offsets) - 1
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], np.arange(first, first + len(found)))
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(lengths))
            self.ids = np.concatenate([self.ids, *found])
        slot = self.slots[np.searchsorted(self.keys, distinct)][which]
        begin, length = self.offsets[slot], self.offsets[slot + 1] - self.offsets[slot]
        ends = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[words.first]


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, made at its first use."""
    key = "encoder-" + hashlib.sha1(tokenizer_json.encode()).hexdigest()
    kept = worker_cache()
    if key not in kept:
        kept[key] = WordEncoder(tokenizer_json)
    return kept[key]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
