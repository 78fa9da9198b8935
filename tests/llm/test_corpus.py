"""The corpus operators against brute force, on small tables with NULL, empty, repeated and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierforge.llm import fingerprints, html, licenses, mixing, packing, quality, set_join, spans, substrings, token_files
from tierforge.llm.hashing import words_by_line, words_of_all

SCHEMA = "doc_id long, text string, source string, size string, node string"


def texts() -> list[str | None]:
    """Made-up words: copies, near copies, shared lines and odd rows."""
    r = random.Random(3)
    names = ["".join(r.choices("abcdeé", k=r.randint(2, 8))) for _ in range(400)]
    body = [" ".join(r.choices(names, k=90)) for _ in range(8)]
    line = " ".join(r.choices(names, k=40))
    near = body[0].split()
    near[50] = "changed"
    return [*body, body[0], " ".join(near), f"{body[1]}\n{line}", f"{line}\n{body[2]} x", None, "", " \n ", "one two", "a" * 500,
            "Released under the MIT License.", " ".join(r.choices(names, k=6000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "own", "own") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id at all here", "s1", "own", "own"), rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_reaches_each_target_and_repeats_no_more_than_allowed(docs, none):
    rows = mixing.mix_to_weights(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(words(r["text"])) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_to_weights(none).count() == 0


def test_text_counts(docs, none):
    for r in quality.judge_documents(docs, []).collect():
        w = words(r["text"])
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen = Counter(grams)
        assert r["n_words"] == len(w)
        assert r["n_repeat_words"] == len({i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)})
    assert quality.judge_documents(none, []).count() == 0


def test_rules_find_bad_texts_they_were_not_fitted_on(spark):
    r = random.Random(1)
    rows = [(int(i % 4 == 0), r.uniform(4, 6), r.uniform(0.5, 3) if i % 4 == 0 else 0.0, 0.1, 0.0, 0.0, r.uniform(0, 0.1)) for i in range(900)]
    df = spark.createDataFrame(rows, ["bad", *quality.FEATURES])
    rules = quality.learn_rules(df.limit(600))
    held = df.withColumn("kept", quality.verdict(rules)).groupBy().agg(F.avg((F.col("kept") == (F.col("bad") == 0)).cast("int"))).first()[0]
    assert held > 0.98
    assert quality.learn_rules(df.where("bad = 0")) == []


def test_licences(docs, none):
    rows = [r for r in licenses.license_report(docs).collect() if r["n_base"]]
    assert [(r["n_base"], r["first_word"], r["base_labels"], r["score"]) for r in rows] == [(1, 3, "mit", 1.0)]
    assert licenses.license_report(none).count() == 0


def test_fingerprints(docs, none):
    rows = fingerprints.fingerprint_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy(F.desc("doc_id")).collect()
    all_texts = [t or "" for t in texts()][::-1]
    for k, r in enumerate(rows):
        a, b = all_texts[k], all_texts[(k + 1) % len(all_texts)]
        edited = a[:len(a) - len(a) // 3] + b[:len(a) // 3]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    by_text = {(all_texts[k], r["fingerprint"]) for k, r in enumerate(rows)}
    assert len(by_text) == len(set(all_texts))
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_linked_documents(docs, none):
    got = {r["doc_id"]: r for r in set_join.link_documents(docs).collect()}
    assert got[8]["component_id"] == got[9]["component_id"] == got[0]["component_id"] == 0
    assert all(r["component_id"] == i for i, r in got.items() if i not in (0, 8, 9))
    assert got[12]["n_shingles"] == got[14]["n_shingles"] == 0 and got[15]["n_shingles"] == 1
    assert set_join.link_documents(none).count() == 0


def test_corpus_keeps_one_of_two_texts_that_share_80_percent_of_five_word_shingles(spark):
    # Made-up words. Two changes in 96 words leave 80.4% of the five-word shingles and 84.2% of the four-word ones.
    text = [f"w{i}" for i in range(96)]
    near = ["changed" if i in (30, 60) else w for i, w in enumerate(text)]
    far = ["changed" if i in (20, 45, 70) else w for i, w in enumerate(text)]
    pair = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(near))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, pair, "").collect()] == [1]
    pair = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(far))], "doc_id long, text string")
    assert corpus_pipeline.keep_one_of_each_group(spark, pair, "").count() == 2


def test_repeated_paragraphs_stay_once(docs, none):
    rows = {r["doc_id"]: r for r in spans.dedup_paragraphs(docs).collect()}
    assert rows[0]["text"] == texts()[0] and rows[8]["text"] == "" and rows[8]["kept_in"] == [0]
    assert rows[10]["text"].count("\n") == 0 and rows[12]["text"] is None
    assert spans.dedup_paragraphs(none).count() == 0


def test_repeated_passages_of_short_lines_stay_once(spark):
    # Made-up words. The passage starts after a different number of short lines each time.
    passage = [" ".join(f"w{i}" for i in range(k, k + 4)) for k in range(0, 60, 4)]
    few = ["a b c d", "e f g h", "i j k l"]
    rows = [(1, ["own start", *passage, "own end"]), (2, ["other", "lines first", *passage, "and last"]), (3, [*few, "x"]), (4, ["y", *few]),
            (5, ["a b c d", "alone here", "not the lines before or after it"]), (6, ["one two"]), (7, ["one two"]),
            (8, [" ".join(f"v{i}" for i in range(30)), "tail"]), (9, ["z", " ".join(f"v{i}" for i in range(30)), "tail"])]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"].split("\n"), r["n_removed"], r["kept_in"]) for r in spans.dedup_paragraphs(docs, min_words=10).collect()}
    changed = {2: (["other", "lines first", "and last"], 60, [1]), 4: (["y"], 12, [3]), 9: (["z"], 31, [8])}
    assert got == {i: changed.get(i, (t, 0, None)) for i, t in rows}


def test_passages_go_by_brute_force(spark):
    # Made-up words. Copied runs of 30 to 160 words begin and end anywhere, and lines break anew in each copy.
    r = random.Random(5)
    docs: list[list[str]] = []
    for i in range(60):
        own = [f"d{i}w{k}" for k in range(r.randint(0, 300))]
        for _ in range(r.randint(0, 2) if i else 0):
            other, at = r.choice(docs), r.randint(0, len(own))
            begin = r.randint(0, len(other))
            own[at:at] = [f"x{i}y{at}", *other[begin:begin + r.randint(30, 160)], f"z{i}y{at}"]
        docs.append(own)
    docs.append(docs[7] + ["between"] + docs[7])
    docs.append(["ha"] * 500)

    def repeated(texts: list[list[str]], width: int) -> list[set[int]]:
        """The words in runs of ``width`` words that stand further ahead too."""
        seen: set[tuple[str, ...]] = set()
        out = []
        for d in texts:
            gone: set[int] = set()
            for i in range(len(d) - width + 1):
                if (run := tuple(d[i:i + width])) in seen:
                    gone.update(range(i, i + width))
                seen.add(run)
            out.append(gone)
        return out

    rows = [(i, "".join(w + r.choice("   \t\n") for w in d), f"own {i}", i, -i) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines string, size long, start long")
    got = {x["doc_id"]: x for x in spans.dedup_paragraphs(df).collect()}
    left = [words(got[i]["text"]) for i in range(len(docs))]
    assert not any(repeated(left[:-1], 50))
    # A last paragraph may differ in up to four words from the one that stays, so runs from 46 words on can go.
    for d, text, sure, possible in zip(docs[:-1], left, repeated(docs[:-1], 50), repeated(docs[:-1], 46), strict=False):
        if not possible:
            assert text == d
        gone = Counter(d) - Counter(text)
        assert sum((gone - Counter(d[i] for i in possible)).values()) <= 4 * (1 + len(possible) // 46)
        assert sum((Counter(d[i] for i in sure) - gone).values()) < 15
    assert all(got[i]["n_removed"] == len(d) - len(words(got[i]["text"])) for i, d in enumerate(docs))
    assert all((x["lines"], x["size"], x["start"]) == (f"own {i}", i, -i) for i, x in got.items())
    # A text that repeats one word on and on keeps its first passage.
    assert 36 <= len(left[-1]) < 86


def test_near_copies_of_a_paragraph_go(spark):
    # Made-up words. One changed word in 80 leaves 88% of the five-word shingles, four leave 58%.
    line = [f"w{i}" for i in range(80)]
    near = ["changed" if i == 40 else w for i, w in enumerate(line)]
    far = [f"c{i}" if i in (15, 32, 48, 64) else w for i, w in enumerate(line)]
    df = spark.createDataFrame([(k, f"start {k}\n{' '.join(t)}\n{k} end") for k, t in enumerate((line, near, far))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in spans.dedup_paragraphs(df).collect()}
    assert got[1] == "start 1\n1 end" and len(words(got[0])) == len(words(got[2])) == 84


def test_words_of_texts_over_a_mebibyte_are_whole():
    for gap in (" ", "\t", "\n"):
        text = gap.join(f"word{i}" for i in range(150_000))
        assert len(text) > 1 << 20
        got, line = words_by_line(text)
        assert (got == np.concatenate([words_by_line(f"word{i}")[0] for i in range(150_000)])).all()
        assert line[-1] == (149_999 if gap == "\n" else 0)
    assert len(words_by_line("a " + "b" * (3 << 20) + " c")[0]) == 3


def test_stages_leave_own_columns_alone(spark, sf001):
    # Made-up columns with the names of values that the stages compute.
    names = ["lines", "n_words", "word_length", "size", "kept", "n_removed", "taken"]
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(60)), f"s{i % 2}") for i in range(12)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in names])
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_repeated_paragraphs, corpus_pipeline.mix_sources):
        out = stage(spark, docs, sf001)
        rows = out.collect()
        assert rows and out.columns == docs.columns
        assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in names)


def test_repeated_strings_go_everywhere(docs, none):
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    seen = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    want = Counter()
    for doc, b in data:
        gone = {k for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for k in range(i, i + 200)}
        want[doc, len(gone), hashlib.sha256(bytes(x for i, x in enumerate(b) if i not in gone)).hexdigest()] += 1
    got = substrings.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_removed"], r["kept_sha256"]) for r in got) == want
    assert substrings.remove_repeats(none).count() == 0


def test_strings_at_frequent_anchors_are_counted_alike(docs, monkeypatch):
    want = Counter(map(tuple, substrings.remove_repeats(docs).collect()))
    monkeypatch.setattr(substrings, "MAX_SORTED", 0)
    assert Counter(map(tuple, substrings.remove_repeats(docs).collect())) == want


def test_token_files_and_packing(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(f"{folder}/{name}")
        tokenizer.encode_special_tokens = True
        rows = docs.select("doc_id", "text").collect()
        ids = [np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in rows]
        if name.startswith("byte"):
            got = token_files.read_token_files(token_files.write_token_files(docs, f"{folder}/{name}", str(tmp_path))).collect()
            assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == Counter(
                (r["doc_id"], len(x), zlib.crc32(x.tobytes())) for r, x in zip(rows, ids, strict=True))
        else:
            got = packing.pack_sequences(packing.token_pieces(docs, f"{folder}/{name}")).orderBy("sequence_id", "offset").collect()
            assert sum(r["length"] for r in got) == sum(map(len, ids))
            for a, b in zip(got, got[1:], strict=False):
                assert b["offset"] == (a["offset"] + a["length"] if a["sequence_id"] == b["sequence_id"] else 0)
                assert b["offset"] + b["length"] <= packing.CAPACITY
            assert packing.pack_sequences(packing.token_pieces(none, f"{folder}/{name}")).count() == 0


def test_blocks_round_trip():
    r = np.random.default_rng(1)
    for ids in (r.integers(0, 50_000, 5000), np.append(r.integers(0, 9, 3000), [1 << 31, 0]), np.zeros(1), np.full(1024, (1 << 32) - 1)):
        ids = ids.astype("<u4")
        blocks = token_files.pack(ids)
        starts = np.cumsum([0, *map(len, blocks[:-1])])
        assert (token_files.unpack(b"".join(blocks), starts) == ids).all()


def test_page_text():
    page = ("<html><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; B</h1><p>First  <b>bold</b><br>line of the text, long enough to count.<p>Second one.<script>x='</p>'</script>"
            "<div class=comments><p>Reader says</p></div></article><aside>More</aside><footer>&copy; me</footer></body></html>")
    assert html.extract_text(page) == "A & B\nFirst bold line of the text, long enough to count.\nSecond one."
    assert html.extract_text(None) == html.extract_text("") == html.extract_text("<p></p>") == ""


def test_page_text_does_not_depend_on_article_tags(spark, sf001):
    pages = [r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").where("html rlike '<(article|main)'").collect()]
    assert pages
    for page in pages:
        text = html.extract_text(page)
        assert text and html.extract_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", page)) == text


def test_names_of_a_page_state_do_not_hide_its_text(spark, sf001):
    pages = [r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").where("html rlike '<body'").collect()]
    for name in ("page no-sidebar", "with-sidebar", "has-comments", "layout banner-top"):
        for page in pages[:60]:
            wrapped = re.sub(r"(<body[^>]*>)", rf'\1<div class="{name}">', page, count=1)
            assert wrapped != page and html.extract_text(wrapped) == html.extract_text(page)


def test_adverts_in_a_line_go_and_named_sections_stay():
    long = "Earlier studies looked at the same question with other means, and found less than this one did, as the tables in the appendix show in detail."
    page = (f"<body><article><h1>Title</h1><p>Some words <span class='ad-label'>Buy <span>this</span> now</span>and more of them, enough to count as text.</p>"
            f"<section class='related-work'><p>{long}</p></section><div class='related'><a href=x>Other</a> <a href=y>News</a></div>"
            "<div class='comments'><p>A reader says a lot here, more than the article does.</p></div></article></body>")
    assert html.extract_text(page) == f"Title\nSome words and more of them, enough to count as text.\n{long}"
    assert html.extract_text("<body><div class='comments'><p>All there is.</p></div></body>") == "All there is."


def test_pages_as_a_table(spark):
    rows = [(1, "<body><p>One &amp; two</p></body>", "own"), (1, "<body><p>One &amp; two</p></body>", "own"), (2, None, "own"), (None, "", None)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = html.extract_pages(df)
    assert sorted(map(str, got.collect())) == sorted(map(str, [type(got.first())(page_id=i, text=t, n_chars=len(t)) for i, t in ((1, "One & two"), (1, "One & two"), (2, ""), (None, ""))]))
    assert html.extract_pages(df.limit(0)).count() == 0


def test_paragraphs_of_many_texts_at_once_equal_those_of_each():
    texts = ["", None, *[" ".join(f"w{(i * k) % 97}" for i in range(n)) + "\n" * (k % 3) + "last line" for k, n in enumerate((3, 49, 50, 51, 200, 400), 1)], " \n ", "end"]
    words, line, first = words_of_all(texts)
    start, size, opening = spans.borders(words, line, first, 50, 80)
    text = np.searchsorted(first, start, "right") - 1
    for i, t in enumerate(texts):
        alone = words_of_all([t])
        assert (words[first[i]:first[i + 1]] == words_by_line(t)[0]).all()
        got = start[text == i] - first[i], size[text == i], opening[text == i]
        assert all((a == b).all() for a, b in zip(got, spans.borders(*alone, 50, 80), strict=True))
    assert len(start) > 20


def test_table_of_repeated_paragraphs_holds_numbers_only(spark):
    """It has a row for each paragraph that stands elsewhere too, so signatures and neighbouring words would outgrow the texts."""
    text = " ".join(f"w{i}" for i in range(120))
    docs = spark.createDataFrame([(1, 1, text), (2, 2, text), (None, 3, text)], "doc_id bigint, source bigint, text string")
    table = spans.paragraph_table(docs, 50, 80)
    assert {kind for _, kind in table.dtypes} <= {"bigint", "int"}
    assert len({r["node"] for r in table.collect()}) * 3 == table.count() > 0
