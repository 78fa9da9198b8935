"""Token ids of cut texts against those of the tokenizers library for the whole text."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierforge.llm import tokens
from tierforge.llm.common import map_texts

#: Made up: marks next to letters, case outside ASCII, combining characters and uneven white space.
TEXTS = [
    "One word. Another, word; and ONE more: word!?", "Wait... what?! It's. We'll, 5. 5.5, x.y", "ÉCOLE École école. ÉCOLE.", "ΣΑΣ. ΣΑΣ σας, ДОМ. дом",
    "H̱. ẖ é. É, İstanbul. ISTANBUL", "two  spaces. \n\n new\tline. ", " starts. with", "a\x00b. \x00 c.", "a\x1eb. c", "", None,
    "中文。 中文. ß. ẞ.", "x" * 100 + ". " + "X" * 100 + ".", "  odd  space.　", "<|endoftext|> <|endoftext|>. end", "one\nline.\nTwo",
]


@pytest.mark.parametrize(("name", "drops_spaces"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_whole_texts(name, drops_spaces, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(tokens.tokenizer_file(name), encoding="utf-8") as f:
        definition = f.read()
    plain = tokens.load_tokenizer(definition)
    plain.encode_special_tokens = True
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for most in (tokens.MAX_PIECES, 4):
        # With few remembered pieces, each call starts a new generation.
        monkeypatch.setattr(tokens, "MAX_PIECES", most)
        for _ in range(3):
            encode = tokens.encoder(definition, drops_spaces)
            assert [np.frombuffer(x, "<u4").tolist() for x in encode(TEXTS)] == expected
            assert [np.frombuffer(next(encode([t])), "<u4").tolist() for t in TEXTS] == expected
    assert tokens.encoder(definition, drops_spaces) is encode, "known pieces are lost from one task to the next"


def test_words_that_differ_in_case_or_end_mark_are_encoded_once():
    assert {tokens.word_of(p, folds=True)[0] for p in ("Word.", "word,", "WORD", "word")} == {"word"}
    assert tokens.word_of("Word.", folds=False) == ("Word", ".")
    assert tokens.word_of("wait...", folds=True) == ("wait...", "")


def test_texts_come_in_small_frames(spark):
    def sizes(frames):
        for pdf in frames:
            yield pd.DataFrame({"n": [len(pdf)], "last": [pdf["text"].iloc[-1]]})

    docs = spark.range(0, 2500, 1, 1).select(F.when(F.col("id") < 2499, F.col("id").cast("string")).alias("text"))
    rows = map_texts(docs, sizes, "n int, last string").collect()
    assert [tuple(r) for r in rows] == [(1000, "999"), (1000, "1999"), (500, None)]
