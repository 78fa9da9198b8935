"""Collocations, filter audits and token counts against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tierforge.llm import collocations, filter_audit, slices, token_counts

SCHEMA = "doc_id long, text string, source string, lang string, n long, part string, mask int, phrase string, key string"


def table(spark, rows):
    """Rows of (doc_id, text, source, lang) with columns of the caller's own under names the operators use."""
    return spark.createDataFrame([(*r, 7, "own", 7, "own", "own") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up words and punctuation: copies, common phrases, empty, NULL and repeated rows."""
    r = random.Random(5)
    names = ["Ab", "b", "c", "dé", "e", "F", "g%", "h"]
    texts = ["".join(r.choice(names) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " "]) for _ in range(r.randint(1, 400)))
             for _ in range(60)]
    texts += [texts[0], texts[0], None, "", " \n ", "x" * 900, "SHOUTING " * 250, " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(300))]
    out = [(i, t, r.choice(["s1", "s1", "s2", None]), r.choice(["en", "en", "fr", None])) for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[1], "s2", "en"), (None, None, None, None)]


def brute_collocations(rows, longest, least, top):
    counts, totals = {}, Counter()
    for _, text, _, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        some = [p for p in f if len(p) > 1 and f[p] >= least]
        found = []
        for p in some:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in some):
                continue
            score, _, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k, k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(4, 50), (30, 2000)])
def test_collocations(spark, rows, least, top):
    # One text of several slices.
    rows = [*rows, (99, " ".join(random.Random(1).choices(["ab", "c"], k=900_000)), None, "xx")]
    got = sorted(map(tuple, collocations.collocations(table(spark, rows), 5, least, top).collect()))
    assert got and got == brute_collocations(rows, 5, least, top)


def test_words_and_phrases_across_slices(monkeypatch):
    words = [b"w%d" % (i % 7) for i in range(1000)]
    monkeypatch.setattr(slices, "SLICE", 20)
    lists = list(collocations.word_lists([b" ".join(words)], 3))
    assert len(lists) > 50 and [w for before, x in lists for w in x[before:]] == words
    assert all(before == 2 and x[:2] == y[-2:] for (_, y), (before, x) in zip(lists, lists[1:], strict=False))
    assert b"".join(slices.word_slices(b"a" * 100 + b" b", size=3)) == b"a" * 100 + b" b"


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3 * 10 ** 12
    got = spark.createDataFrame([(big, big * 9, big + 1, big + 2)], "a long, n long, l long, r long").select(collocations.cut_score()).first()[0]
    assert got == 1000 * big * big * 9 // ((big + 1) * (big + 2))


def brute_audit(rows, labels):
    first = {}
    for i, t, _, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    cells = {}
    for i, t, source, _ in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and first[t] < i}
        cells.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out = {}
    for part, docs in cells.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            gone = set()
            for k, f in enumerate(order):
                here = [(failed, good, toxic) for failed, good, toxic in docs if f in failed and not failed & gone]
                gone.add(f)
                shapley[f] += len(here)
                out[part, order, k + 1] = [sum(not failed & gone for failed, _, _ in docs), len(here), sum(f in failed for failed, _, _ in docs) - len(here),
                                           sum(failed == {f} for failed, _, _ in docs), sum(g for _, g, _ in here), sum(t for _, _, t in here)]
        for key in out:
            if key[0] == part:
                out[key].append(shapley[key[1][key[2] - 1]])
    return out


def test_failures_of_a_text_in_slices(rows, monkeypatch):
    whole = [filter_audit.text_failures(t or "") for _, t, *_ in rows]
    monkeypatch.setattr(slices, "SLICE", 40)
    assert [filter_audit.text_failures(t or "") for _, t, *_ in rows] == whole


def test_filter_audit(spark, rows):
    labels = {i: (int(i % 3 == 0), int(i % 4 == 0)) for i in range(0, 60, 2)}
    df = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(2, 0, 0), (None, 1, 1)], "doc_id long, quality long, toxic long")
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.audit_filters(table(spark, rows), df).collect()}
    assert got == brute_audit(rows, labels)
    assert filter_audit.audit_filters(table(spark, []), df).count() == 0


def brute_counts(rows, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)


def test_token_counts(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(2)
    # Made-up texts: special strings, contractions and white space at every place a cut may fall, and words longer than an overlap.
    parts = ["<|endoftext|>", "we're ", "don't", "   ", "\n\n", "naïve", " 日本語", "!!", "123 ", "<|endof", "text|>", " a"]
    odd = ["".join(r.choices(parts, k=n)) for n in (3, 40, 300, 900)] + ["abc" * 2000 + " end", " " * 1500 + "x", "ab " * 100 + "q" * 3000 + " cd" * 300]
    rows = [*rows, *[(1000 + i, t, None, None) for i, t in enumerate([*odd, odd[3]])]]
    got = token_counts.count_tokens(table(spark, rows), path, overlap=16).collect()
    assert Counter((x["doc_id"], x["n_bytes"], x["n_tokens"]) for x in got) == brute_counts(rows, path)
    assert all(x["over_limit"] == (x["n_tokens"] > 512) for x in got)
    assert token_counts.count_tokens(table(spark, []), path).count() == 0


def test_chunks_cover_a_text():
    for n in (0, 1, 511, 512, 513, 974, 2000):
        text = "".join(chr(65 + i % 50) for i in range(n))
        found = list(token_counts.chunks(text, 16))
        assert found[0][1] == 0 and [x[3] for x in found] == [False] * (len(found) - 1) + [True]
        assert all(text[s:s + len(c)] == c for _, s, c, _ in found) and all(b[1] == a[1] + len(a[2]) - 16 for a, b in zip(found, found[1:], strict=False))
