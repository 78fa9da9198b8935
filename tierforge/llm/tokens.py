"""Token ids of whole texts, fast enough for a corpus.

Both kinds of tokenizer used here never join text across a space or line feed, so a text is cut
there and each distinct piece is encoded once per worker. The pieces' ids, joined, equal those of
the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Encoded pieces that a worker remembers. When half of them are new, those not met since are forgotten.
MAX_PIECES = 800_000
#: Characters of text for which new pieces are encoded together.
_TOGETHER = 2_000_000
_LONGEST = 60
_ENDS = frozenset(".,;:!?")
_CUT = "\x1e"
_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_UNEVEN = rf"{_SPACE}{_SPACE}|{_SPACE}\z|\A{_SPACE}|\x1E"
_WORD_START = re.compile(r"(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """The tokenizer's definition, a file of fixed size, sent to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def load_tokenizer(definition: str):
    """The tokenizer, without threads of its own: Spark's tasks already use all cores, and each thread
    would hold memory in every worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_of(piece: str, folds: bool) -> tuple[str, str]:
    """A piece that has the same ids up to a mark at its end, and that mark.

    Tokenizers cut between a letter and a mark. Only characters that every version of Unicode treats alike are touched.
    """
    end = piece[-1:] if piece[-1:] in _ENDS and "A" <= piece[-2:-1] < "\u0500" and piece[-2].isalpha() else ""
    word = piece[:-1] if end else piece
    # Below U+0300 no character joins another one, so case can be folded first.
    return word.lower() if folds and word and max(word) < "\u0300" else word, end


@lru_cache(maxsize=1)
def encoder(definition: str, drops_spaces: bool) -> Callable[[Iterable[str | None]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers.

    ``drops_spaces``: the tokenizer ignores white space; else a word's space belongs to it. A None
    counts as an empty text. A worker keeps the function, and with it the pieces it knows, from one task
    to the next.
    """
    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = True
    folds = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    # Many pieces are encoded as one text, with a separator that stays a token of its own.
    separator = " \x00 " if drops_spaces else "\n"
    mark = tokenizer.encode(separator, add_special_tokens=False).ids
    assert len(mark) == 1, "the tokenizer has no single token for the separator"
    ends = {c: np.array(tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in _ENDS}
    first = {"": b"", separator: np.array(mark, "<u4").tobytes()}
    # Pieces met since the last change of generation, and those of the generation before.
    known, older = dict(first), {}

    def learn(pieces: Iterable[str]) -> None:
        pieces = list(pieces)
        lots = [pieces[i:i + 1000] for i in range(0, len(pieces), 1000)]
        for some, e in zip(lots, tokenizer.encode_batch_fast([separator.join(x) for x in lots], add_special_tokens=False), strict=True):
            found = np.array(e.ids, "<u4")
            stops = [*(np.flatnonzero(found == mark[0]) * 4).tolist(), len(found) * 4]
            data, start = found.tobytes(), 0
            for p, stop in zip(some, stops, strict=True):
                known[p] = data[start:stop]
                start = stop + 4

    def learn_each(pieces: Iterable[str]) -> None:
        pieces = list(pieces)
        for p, e in zip(pieces, tokenizer.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
            known[p] = np.array(e.ids, "<u4").tobytes()

    def recall(pieces: set[str]) -> set[str]:
        """Take what the generation before knows of ``pieces`` into this one; returns the rest."""
        new = pieces.difference(known)
        unknown = new.difference(older)
        again = new - unknown
        known.update(zip(again, map(older.__getitem__, again), strict=True))
        return unknown

    def learn_words(pieces: set[str]) -> None:
        """Learn pieces by way of their words: without a mark at the end, and in lower case if case makes no difference."""
        words = {p: word_of(p, folds) for p in pieces}
        learn(recall({w for w, _ in words.values()}))
        for p, (word, end) in words.items():
            known[p] = known[word] + ends[end] if end else known[word]

    def alone(text: str) -> bytes:
        """The ids of a text in which the separator may stand, or touch white space."""
        pieces = text.replace("\n", " ").split(" ") if drops_spaces else _WORD_START.split(text)
        new = recall(set(pieces))
        learn_each(new)
        data = b"".join(map(known.__getitem__, pieces))
        forget_long(new)
        return data

    def forget_long(pieces: Iterable[str]) -> None:
        for p in pieces:
            if len(p) > _LONGEST:
                known.pop(p, None)
                known.pop(word_of(p, folds)[0], None)

    def even(texts: pa.Array) -> Iterator[bytes]:
        """The ids of all other texts. Arrow finds the distinct pieces; only those are looked up one by one."""
        if drops_spaces:
            cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        else:
            cut = pc.split_pattern(pc.replace_substring(pc.replace_substring(texts, " ", _CUT + " "), "\n", _CUT + "\n" + _CUT), _CUT)
        coded = cut.flatten().dictionary_encode()
        pieces, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = recall(set(pieces))
        learn_words(new)
        data = list(map(known.__getitem__, pieces))
        forget_long(new)
        sizes = np.fromiter(map(len, data), "i8", len(data)) // 4
        ids, starts = np.frombuffer(b"".join(data), "<u4"), np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        ids = ids[np.repeat(starts[which] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        for a, b in pairwise(ends[cut.offsets.to_numpy()].tolist()):
            yield ids[a:b].tobytes()

    def together(texts: list[str]) -> Iterator[bytes]:
        nonlocal known, older
        if len(known) > MAX_PIECES // 2:
            known, older = dict(first), known
        table = pa.array(texts, pa.large_string())
        odd = pc.match_substring(table, "\x00") if drops_spaces else pc.match_substring_regex(table, _UNEVEN)
        rest = even(table.filter(pc.invert(odd)))
        for text, is_odd in zip(texts, odd.to_pylist(), strict=True):
            yield alone(text) if is_odd else next(rest)

    def run(texts: Iterable[str | None]) -> Iterator[bytes]:
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > _TOGETHER:
                yield from together(some)
                some, size = [], 0
        yield from together(some)

    return run
