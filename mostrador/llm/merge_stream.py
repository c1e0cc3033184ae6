"""Subword tokens by a merge list, encoded and decoded as a stream.

Merging the pairs of a word in the order of the merge list looks at the whole
word.  Yet a symbol can only change tokens to its left through a chain of merges
of ever higher rank, and the merge list says how far the longest such chain
reaches: the *lookahead*.  Tokens that end further from what has been read so
far than that are final.  So a word is merged in windows, tokens leave as soon
as they are final, and the next window starts after the last of them.  A word of
any length takes the memory of one window.

Decoding is a state machine: tokens go in, text comes out, and bytes of a
character that isn't complete yet are kept until the next tokens.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mostrador.llm.token_ids import read_tokenizer
from mostrador.llm.words import slices, text_bytes, worker_cache

WINDOW = 4096  # symbols that a window may settle, besides the lookahead
MOST_WORDS = 600_000  # words a worker remembers before it starts afresh
WORDS_AT_ONCE = 50_000
DECODED_AT_ONCE = 1 << 16
_NEVER = np.iinfo(np.int64).max
_TOKENS = "id bigint, n_tokens bigint, ids binary"
_TEXTS = "id bigint, n_tokens bigint, ids binary, decoded string"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    where it prints, else the next letter from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(byte if byte in printing else next(rest)) for byte in range(256)]


class MergeList:
    """The merges of a subword vocabulary, applied to many words at once."""

    def __init__(self, model: dict):
        vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        rules = [tuple(rule.split(" ")) if isinstance(rule, str) else tuple(rule) for rule in model["merges"]]
        ids = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in rules], np.int64).reshape(-1, 3)
        pairs = ids[:, 0] << 32 | ids[:, 1]
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs, self.merged = pairs[self.rank], ids[:, 2]
        self.size = np.ones(max(vocabulary.values()) + 1, np.int64)
        for left, right, whole in ids.tolist():
            self.size[whole] = self.size[left] + self.size[right]
        self.lookahead = _lookahead(ids.tolist(), self.size)
        letters = _byte_letters()
        self.inner = np.array([vocabulary.get(letter, -1) for letter in letters])
        self.last = np.array([vocabulary.get(letter + self.suffix, -1) for letter in letters])

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol with the next one of its word."""
        if not len(self.pairs):
            return np.full(len(at), _NEVER)
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (word[after] == word[at]) & (after > at), self.rank[found], _NEVER)

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the symbols ``ids``, and the word of each; ``word`` is
        ascending.  Each round applies the first possible merge of every word."""
        done = []
        rank = self._ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            open_ = best < _NEVER
            if not open_.all():
                done.append((ids[~open_], word[~open_]))
                ids, word, rank, best = ids[open_], word[open_], rank[open_], best[open_]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == best)
            # In a run of equal symbols, pairs overlap: the leftmost ones merge.
            new_run = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = self._ranks(ids, word, changed)
        if not done:
            return ids, word
        ids, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One symbol per byte of all words, and where each word ends."""
        data = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        breaks = np.flatnonzero(data == ord("\n"))
        ends, data = breaks - np.arange(len(breaks)), np.delete(data, breaks)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        if len(ids) and ids.min() < 0:
            raise ValueError("the vocabulary lacks a byte of the text")
        return ids, ends

    def encode(self, words: list[str], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, none of them empty, one after the other, and
        how many each has."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        ids, ends = self.symbols(words)
        low, open_, found = np.concatenate(([0], ends[:-1])), np.arange(len(words)), []
        while len(open_):
            high = np.minimum(low + window + self.lookahead, ends[open_])
            lengths = high - low
            inside = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            tokens, word = self.merge(ids[inside], np.repeat(np.arange(len(open_)), lengths))
            size = self.size[tokens]
            reached = np.cumsum(size) - np.repeat(np.cumsum(lengths) - lengths, np.bincount(word, minlength=len(open_)))
            final = (high == ends[open_])[word] | (reached <= window)
            found.append((tokens[final], open_[word[final]]))
            low = low + np.bincount(word[final], size[final], len(open_)).astype(np.int64)
            rest = low < ends[open_]
            low, open_ = low[rest], open_[rest]
        tokens, word = (np.concatenate(x) for x in zip(*found))
        return tokens[np.argsort(word, kind="stable")].astype("<u4"), np.bincount(word, minlength=len(words))


def _lookahead(rules: list[list[int]], size: np.ndarray) -> int:
    """How many symbols to the left a symbol can change tokens.

    If a merge takes place only because of what follows, its left part ``a``
    differs from then on for the token before it.  That one can only react by a
    later merge whose right part begins with ``a``.  The longest chain of such
    merges is found from the last merge to the first.
    """
    first_part = {whole: left for left, _, whole in rules}
    reach: dict[int, int] = {}
    most = 0
    for left, right, _ in reversed(rules):
        chain = int(size[left]) + reach.get(left, 0)
        most = max(most, chain)
        begins: int | None = right
        while begins is not None:
            reach[begins] = max(reach.get(begins, 0), chain)
            begins = first_part.get(begins)
    return most + 1


class WordEncoder:
    """Token ids of white-space separated words, remembered once encoded."""

    def __init__(self, definition: str):
        parts, whole = json.loads(definition), Tokenizer.from_str(definition)
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = (steps[0].get("pattern") or {}).get("Regex")
        if parts["model"].get("type") != "BPE" or not parts["model"].get("end_of_word_suffix") or not pattern or steps[-1].get("type") != "ByteLevel":
            raise ValueError("the tokenizer must have a merge list over bytes that marks the ends of words")
        self.merges = MergeList(parts["model"])
        self.normalize, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in parts["added_tokens"]}
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)"
        # Latin letters, digits and signs: Python and the library agree on all of
        # them, whatever edition of Unicode each follows.
        common = [chr(code) for code in range(0x21, 0x300) if not chr(code).isspace() and self.normalize(chr(code)) == chr(code).lower()]
        self.marks = re.compile(marks)
        self.odd = re.compile(f"[^{re.escape(''.join(common))}]|{marks}")
        self.parts = regex.compile(f"\n|{pattern}")
        self.known: dict[bytes, bytes] = {}

    def _learn(self, new: set[bytes]) -> None:
        """Encode new words, many at once."""
        plain, odd = [], []
        for word in b"\n".join(new).decode().split("\n") if new else []:
            (odd if self.odd.search(word) else plain).append(word)
        for low in range(0, len(plain), WORDS_AT_ONCE):
            self._learn_plain(plain[low : low + WORDS_AT_ONCE])
        for word in odd:
            self.known[word.encode()] = self._encode_odd(word)

    def _learn_plain(self, words: list[str]) -> None:
        at = {"\n": 0}
        part = np.array([at.setdefault(text, len(at)) for text in self.parts.findall("\n".join([*words, ""]).lower())], np.int64)
        ids, lengths = self.merges.encode(list(at)[1:])
        lengths = np.append(0, lengths)
        starts, lengths = (np.cumsum(lengths) - lengths)[part], lengths[part]
        ends = np.cumsum(lengths)
        data = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()
        stops = (4 * ends[part == 0]).tolist()
        self.known.update(zip("\n".join(words).encode().split(b"\n"), [data[low:high] for low, high in zip([0, *stops], stops)]))

    def _encode_odd(self, word: str) -> bytes:
        """A word of other scripts or with special tokens in it."""
        done, low = [], 0
        for mark in [*self.marks.finditer(word), None]:
            text = self.normalize(word[low : mark.start() if mark else None])
            done.append(self.merges.encode([text[a:b] for _, (a, b) in self.split(text)])[0].tobytes())
            if mark:
                done.append(self.special[mark.group()])
                low = mark.end()
        return b"".join(done)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        data, offsets = text_bytes(texts)
        content, offsets = data.tobytes(), offsets.tolist()
        words = [content[low:high].split() for low, high in zip(offsets, offsets[1:])]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = set().union(*words)
        self._learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, text)) for text in words]


class TextStream:
    """Text of tokens that arrive in parts, as the tokenizer decodes them.

    A tokenizer without a decoder of its own puts a space between tokens.
    """

    def __init__(self, pieces: list[bytes], between: bytes):
        self.pieces, self.between, self.begun = pieces, between, False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        data = self.between.join(map(self.pieces.__getitem__, ids.tolist()))
        if self.begun and len(ids):
            data = self.between + data
        self.begun = self.begun or len(ids) > 0
        return self.characters.decode(data, last)


def token_pieces(definition: str) -> tuple[list[bytes], bytes]:
    """Bytes that each token id adds to a decoded text, and those between two."""
    parts = json.loads(definition)
    tokens = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    kind = (parts.get("decoder") or {}).get("type")
    if kind not in (None, "ByteLevel"):
        raise ValueError(f"unknown decoder {kind}")
    letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
    pieces = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        pieces[i] = bytes(map(letters.__getitem__, token)) if kind and all(letter in letters for letter in token) else token.encode()
    return pieces, b"" if kind else b" "


def _worker(kind: str, definition: str, make):
    """The worker's object of this kind for the tokenizer."""
    held = worker_cache()
    if held.get(kind, (None,))[0] != definition:
        held[kind] = definition, make(definition)
    return held[kind][1]


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    words = _worker("merge_stream", definition, WordEncoder)
    for part in (part for batch in batches for part in slices(batch, 1)):
        ids = words.encode(part.column(1))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=["id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    pieces, between = _worker("token_pieces", definition, token_pieces)

    def text(ids: pa.Scalar) -> str:
        stream, numbers = TextStream(pieces, between), np.frombuffer(ids.as_buffer() or b"", "<u4")
        parts = [stream.feed(numbers[low : low + DECODED_AT_ONCE]) for low in range(0, len(numbers), DECODED_AT_ONCE)]
        return "".join([*parts, stream.feed(numbers[:0], last=True)])

    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(text, batch.column(2)), pa.string())], names=["id", "n_tokens", "ids", "decoded"])


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))


def encode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every
    row's whole text.

    ``tokenizer`` is the path of a tokenizer file whose merge list marks the ends
    of words.  Null and blank texts have no tokens.  Rows stay as they are:
    repeated ones are repeated, a null id stays null, other columns are ignored.
    """
    definition = read_tokenizer(tokenizer)
    return _texts(documents, id_col, text_col).mapInArrow(lambda batches: _encoded(batches, definition), _TOKENS)


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of :func:`encode` with their text in ``decoded``, special tokens
    included; null ids give an empty text."""
    definition = read_tokenizer(tokenizer)
    return tokens.select("id", "n_tokens", "ids").mapInArrow(lambda batches: _decoded(batches, definition), _TEXTS)


def encode_and_decode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both steps in one pass over the texts: what a model reads of each."""
    definition = read_tokenizer(tokenizer)
    return _texts(documents, id_col, text_col).mapInArrow(lambda batches: _decoded(_encoded(batches, definition), definition), _TEXTS)
