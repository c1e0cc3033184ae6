"""Token ids of whole text columns.

Subword tokenizers that drop white space give a word the same ids wherever it
stands.  Each distinct word is then encoded once per worker, and texts are put
together from the ids of their words.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mostrador.llm.words import find_words, worker_cache

TABLE_BITS = 21
MOST_WORDS = 2_000_000  # words kept by a worker; it then starts afresh
_PLAIN = re.compile("[a-zß-öø-ÿ]+[.,]?")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which travels to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> "Encoder":
    """The worker's encoder for a tokenizer definition."""
    cache = worker_cache()
    if cache.get("definition") != definition:
        cache["definition"], cache["encoder"] = definition, Encoder(definition)
    return cache["encoder"]


class Encoder:
    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        ids = lambda text: self.whole.encode(text, add_special_tokens=False).ids
        self.by_word = ids("ab cd") == ids(" \n ab\t cd ") == ids("ab") + ids("cd")
        self.fold_case = ids("Abc XyZ") == ids("abc xyz")
        self.plain = self._plain_words(parts) if self.by_word and self.fold_case else None
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.at = np.full(1 << TABLE_BITS, -1, np.int32)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain_words(self, parts: dict) -> Tokenizer | None:
        """The same model for lower-case words of Latin letters, which need no
        normalising; None if the model doesn't mark the ends of words."""
        suffix = parts["model"].get("end_of_word_suffix")
        if parts["model"].get("type") != "BPE" or not suffix:
            return None
        split = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, level]}}))
        vocabulary = parts["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        probe = "straße und déjà vu the information ça unglaublich"
        same = plain.encode(probe, add_special_tokens=False).ids == self.whole.encode(probe, add_special_tokens=False).ids
        comma = self.whole.encode("und,", add_special_tokens=False).ids == plain.encode("und ,", add_special_tokens=False).ids
        return plain if same and comma else None

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and how many each has."""
        lists: list = [None] * len(words)
        if self.plain:
            lowered = [w.lower() for w in words]
            plain = [i for i, w in enumerate(lowered) if _PLAIN.fullmatch(w)]
            marked = [lowered[i][-1] in ".," for i in plain]
            text = " ".join(f"{w[:-1]} {w[-1]}" if m else w for w, m in zip((lowered[i] for i in plain), marked))
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
            last = np.cumsum(np.array(marked, np.int64) + 1) - 1
            if len(ends) == len(plain) + sum(marked):
                for i, part in zip(plain, np.split(ids, ends[last][:-1])):
                    lists[i] = part
        rest = [i for i, x in enumerate(lists) if x is None]
        for i, found in zip(rest, self.whole.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            lists[i] = np.array(found.ids, np.uint32)
        return np.concatenate(lists), np.array([len(x) for x in lists], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and each text's offset."""
        words = find_words(texts, self.fold_case)
        content = words.data.tobytes()
        if not self.by_word or any(token in content for token in self.special):
            lists = [x.ids for x in self.whole.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)]
            return np.array([i for x in lists for i in x], np.uint32), np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64)))
        if len(self.starts) > MOST_WORDS:
            self._clear()
        slot = (words.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        at = np.where(self.keys[slot] == words.hashes, self.at[slot], -1).astype(np.int64)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            missing = missing[np.argsort(words.hashes[missing], kind="stable")]
            hashes = words.hashes[missing]
            new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
            ids, lengths = self._encode_words([content[words.starts[i] : words.ends[i]].decode() for i in missing[new]])
            at[missing] = len(self.starts) + np.cumsum(new) - 1
            self.keys[slot[missing]], self.at[slot[missing]] = hashes, at[missing]
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths, self.ids = np.concatenate((self.lengths, lengths)), np.concatenate((self.ids, ids))
        lengths = self.lengths[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[words.first]

    def encode_ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, with ``end_id`` after every text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))
