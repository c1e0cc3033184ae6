"""Streamed subword tokens against the tokenizer library and whole-word merges."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mostrador.llm import merge_stream

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def odd_texts():
    """Made-up texts: null, blank, special tokens, scripts, marks, one endless word."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz'ÀéßñİΣς,.!?0123456789 \n\t ́日本й"
    noise = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(150)]
    fixed = [None, "", " \n ", "it's they'll !'s 's''s", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ é ́x", "x\x1cy\x85z w", "ab" * 20_000, "the" * 9_000, "one one"]
    return [*fixed, *noise, "one one"]


@needs_tokenizer
def test_tokens_and_decoded_texts_equal_the_library(spark):
    texts = odd_texts()
    ids = [None if i == 3 else min(i, len(texts) - 2) for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id bigint, text string, ids string")
    library = Tokenizer.from_file(TOKENIZER)
    expected = []
    for i, text in zip(ids, texts):
        tokens = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(tokens), tokens, library.decode(tokens, skip_special_tokens=False)))
    for found in (merge_stream.encode_and_decode(rows, TOKENIZER), merge_stream.decode(merge_stream.encode(rows, TOKENIZER), TOKENIZER)):
        got = [(r.id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found.collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert merge_stream.encode_and_decode(rows.limit(0), TOKENIZER).count() == 0


def merged_whole(word, rules):
    """The merge list applied to a whole word, one merge at a time."""
    tokens = [*word[:-1], word[-1] + "_"]
    while True:
        ranks = [(rules.index(pair), at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in rules]
        if not ranks:
            return tokens
        at = min(ranks)[1]
        tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]


def test_windows_of_the_lookahead_give_the_merges_of_the_whole_word():
    rng = random.Random(7)
    for _ in range(40):
        tokens, rules = ["a", "b", "c", "a_", "b_", "c_"], []
        while len(rules) < 12:
            pair = rng.choice(tokens), rng.choice(tokens)
            if not pair[0].endswith("_") and "".join(pair) not in tokens:
                rules.append(pair)
                tokens.append("".join(pair))
        merges = merge_stream.MergeList({"vocab": {t: i for i, t in enumerate(tokens)}, "merges": rules, "end_of_word_suffix": "_"})
        words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 120))) for _ in range(12)]
        ids, lengths = merges.encode(words, window=max(map(len, tokens)))
        assert [[tokens[i] for i in part] for part in np.split(ids, np.cumsum(lengths)[:-1])] == [merged_whole(w, rules) for w in words]


def test_characters_may_be_split_between_tokens():
    stream = merge_stream.TextStream([b"\xc3", b"\xa9t", b"\xff"], b"")
    assert [stream.feed(np.array(part)) for part in ([0], [1, 1], [0])] == ["", "ét�t", ""]
    assert stream.feed(np.array([2]), last=True) == "��"
