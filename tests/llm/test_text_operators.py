"""Operators on document texts against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from dnstally.llm import bpe, language_model, toxicity
from dnstally.llm.decontamination import benchmark_overlap, find_passages, without_passages
from dnstally.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from dnstally.llm.language_model import count_tokens, score_texts
from dnstally.llm.licences import ISC, LICENCE_FILES, MIT, bundled_licences, find_licences
from dnstally.llm.near_duplicates import fingerprints, near_duplicates, without_near_duplicates
from dnstally.llm.page_text import extract_text, main_text
from dnstally.llm.quality import quality_scorer
from dnstally.llm.toxicity import toxicity_scorer

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = {
    1: PASSAGE,
    2: "before it " + PASSAGE.upper().replace(" ", ", ") + " and after it",
    3: "one two three four five six seven eight nine and nothing more",
    4: None,
    5: "",
    6: "a short phrase stands here",
    7: "one two three four five six seven eight nine  ten eleven twelve ",
    8: "été " * 3000,
    9: " \t\n",
}


@pytest.fixture(scope="module")
def documents(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "x", 0, "y") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, items string, n int, text_sha256 string")


def test_passages_match_a_search_for_every_window(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE), (2, "Short PHRASE"), (3, None), (4, ""), (5, PASSAGE)], "item_id int, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_passages(documents, items).collect()}
    assert got == {
        1: (12, 12, [1, 5]), 2: (17, 12, [1, 5]), 3: (12, 0, []), 4: (0, 0, []), 5: (0, 0, []),
        6: (5, 2, [2]), 7: (12, 12, [1, 5]), 8: (3000, 0, []), 9: (0, 0, []),
    }
    clean = without_passages(documents, items)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 8, 9}
    assert find_passages(documents, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_overlap_matches_a_search_of_all_windows(spark, data_root, folder):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"no folder {folder}")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    owners = {}
    for r in spark.read.parquet(f"{path}/benchmark.parquet").collect():
        item = words(r["text"])
        for i in range(max(1, len(item) - 9) if item else 0):
            owners.setdefault(tuple(item[i : i + 10]), set()).add(r["item_id"])
    lengths = {len(w) for w in owners}
    shared = {}
    documents = spark.read.parquet(f"{path}/documents.parquet").collect()
    texts = [(r["doc_id"], words(r["text"])) for r in documents]
    repeated = {i for i, n in Counter(i for i, _ in texts).items() if n > 1}
    for doc_id, text in texts:
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if found := owners.get(tuple(text[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        listed = ",".join(sorted(str(i) for i in items if i is not None))
        n_items = len(items - {None})
        shared[doc_id] = (len(text), len(hit), n_items, hashlib.sha256(listed.encode()).hexdigest(), bool(hit))
    got = benchmark_overlap(spark, str(path)).collect()
    assert len(got) == len(texts)
    assert all(tuple(r)[1:] == shared[r["doc_id"]] for r in got if r["doc_id"] not in repeated)


def test_exact_duplicates_keep_the_longest_text(documents):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_duplicates(documents).collect()}
    digest = lambda t: hashlib.sha256(re.sub(r"[ \t-\r]", "", t or "").encode()).hexdigest()
    keeper = {1: 7, 7: 7, 4: 9, 5: 9, 9: 9}
    sizes = {7: 2, 9: 3}
    assert got == {i: (k := keeper.get(i, i), sizes.get(k, 1), i == k, digest(t)) for i, t in TEXTS.items()}
    left = without_exact_duplicates(documents)
    assert left.columns == documents.columns and {r["doc_id"] for r in left.collect()} == {2, 3, 6, 7, 8, 9}


def _fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 400)]
    texts = [None, "", "one", "two words"]
    for group in range(6):
        own = base[group * 40 :] + [f"g{group}"] * 3
        texts += [" ".join(own[:n] + ["changed"] + own[n:]) for n in range(0, 60, 4)]
    prints = fingerprints(pa.array(texts)).view(np.uint64).tolist()
    assert prints == [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            group[i] = min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(documents).collect()} == dict(enumerate(group))
    assert without_near_duplicates(documents).count() == len(set(group)) < len(texts)


def test_tokens_equal_the_library(spark, documents):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    odd = ["It's we'RE", "ΑΣ ΟΔΟΣ é", "x<|endoftext|>y", "日本語 ½ 12", "a" * 5000, "👩‍👧\u0085b"]
    rows = [*TEXTS.items(), *enumerate(odd, 100)]
    got = bpe.encoded_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r["doc_id"]: r["ids"] for r in got} == expected
    assert all(r["decoded"] == library.decode(expected[r["doc_id"]], skip_special_tokens=False) for r in got)


def test_language_model_beats_token_counts_on_held_out_texts(spark):
    # Made-up sentences in which each word tells the next.
    random = np.random.default_rng(1)
    chains = [["aa", "bb", "cc", "dd"], ["ee", "ff", "gg", "hh"]]
    rows = [(i, " ".join(w for _ in range(20) for w in chains[random.integers(2)])) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "never seen")]
    held_out = F.col("doc_id") % 5 == 2
    scored = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), held_out).collect()
    by_id = {r["doc_id"]: r for r in scored}
    assert len(scored) == len(rows) and by_id[1000]["n_tokens"] == by_id[1001]["n_tokens"] == 1
    assert by_id[1002]["held_out"] and by_id[1002]["n_tokens"] == 3 and by_id[1002]["n_known"] == 1
    tested = [r for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert all(0 > r["score"] > 0.7 * r["base_score"] for r in tested)


def test_repeated_pairs_of_tokens_are_counted_and_each_row_scored_by_its_own_text(spark):
    texts = [(None, "a b c"), (None, "a b d"), (1, "a b c"), (1, "a B\tc"), (2, None), (3, "")]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    counts, pairs = count_tokens(documents.select("text"))
    assert sorted(r["n"] for r in counts.collect()) == [1, 3, 4, 4, 6]
    # The tokens before each token: none, a, a b, b c, and b d, which only one token follows.
    assert sorted(r["n_after"] for r in pairs.collect()) == [3, 4, 4, 6]
    assert all(sum(r["after"].values()) == r["n_after"] for r in pairs.collect())
    scores = [(r["doc_id"], round(r["score"], 6)) for r in score_texts(documents, F.lit(False)).collect()]
    assert len(scores) == 6 and len(set(scores)) == 5 and len({s for i, s in scores if i == 1}) == 1


def test_quality_of_held_out_texts(spark):
    random = np.random.default_rng(2)
    words = ["the", "house", "river", "and", "green", "walks", "slowly", "under", "old", "trees"]
    good = lambda: " ".join(random.choice(words, 60)) + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in random.choice(words, 60))
    rows = [(i, good() if i % 2 else junk()) for i in range(400)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(5000, 1), (3, None)], "doc_id bigint, quality int")
    score = quality_scorer(documents, labels, F.col("doc_id") % 4 > 1)
    got = {r["doc_id"]: r["s"] for r in documents.select("doc_id", score("text").alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(400)) and got[900] == got[901]


def test_toxicity_does_not_blame_groups(spark):
    # Made-up sentences: insults often name one group, but the group's name alone is neutral.
    random = np.random.default_rng(4)
    words = [f"word{i}" for i in range(40)]
    text = lambda *more: " ".join([*random.choice(words, 20), *more])
    rows = [(i, text("idiot", "muslims") if i % 4 == 0 else text()) for i in range(400)]
    documents = spark.createDataFrame([*rows, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    score = toxicity_scorer(documents, labels, F.lit(False))
    tests = spark.createDataFrame([("muslims " + text(),), (text("idiot"),), (text(),), (None,)], "t string")
    neutral, insult, plain, empty = [r["s"] for r in tests.coalesce(1).select(score("t").alias("s")).collect()]
    assert insult > 0.7 and max(neutral, plain, empty) < 0.3
    assert toxicity.features(pa.array([], pa.string())).to_pylist() == []


def test_page_text_drops_what_surrounds_an_article(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Fish &amp; chips</h1><p>Short.<p>This is the first of the long parts of the article, and it is
      written in words that are common in all of it.<div id=comments><p>Nice!</p></div></article><footer>&copy; us</footer>"""
    text = "Fish & chips\nShort.\nThis is the first of the long parts of the article, and it is written in words that are common in all of it."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p")], "page_id int, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(rows).collect()} == {1: text, 2: "", 3: ""}
    assert main_text("<main><p>Only this</p></main><p>" + "</div>" * 50) == "Only this"


def test_licences_match_across_spellings(spark):
    texts = [
        "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace(",", ""),
        "Some prose.\nThis software is distributed under the Apache Licence v2.0\nMore.",
        "The MIT campus is large.", None, "",
    ]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), bundled_licences(spark))
    got = {r["doc_id"]: (r["licences"], r["whole_text"]) for r in found.collect()}
    assert got == {0: (["MIT"], True), 1: (["Apache-2.0"], False), 2: ([], False), 3: ([], False), 4: ([], False)}


def test_licence_files_are_found_as_they_are_shipped(spark):
    # The holders are made up for the test.
    line = "Copyright (c) Some Body <some@body.example>"
    bsd = (LICENCE_FILES / "BSD-3-Clause.txt").read_text()
    files = [
        ("MIT", f"MIT License\n\n{line}\n\n{MIT}"),
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2014 Some Body\n\n{MIT}"),
        ("ISC", f"The ISC License\n\n{line}\n\n{ISC}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, Some Body. All rights reserved.\n\n{bsd}"),
        ("BSD-3-Clause", f"{line}\nAll rights reserved.\n\n{bsd.replace('the copyright holder nor', 'Some Body nor')}"),
        *((p.stem, p.read_text()) for p in sorted(LICENCE_FILES.iterdir())),
    ]
    notices = [("LicenseRef-All-Rights-Reserved", "Some prose.\nAll rights reserved.\nMore."), ("LicenseRef-All-Rights-Reserved", "© 2020 Some Body. All rights reserved.\nProse.")]
    rows = [(i, text) for i, (_, text) in enumerate(files + notices)]
    found = find_licences(spark.createDataFrame(rows, "doc_id int, text string"), bundled_licences(spark)).collect()
    wanted = [([name], True) for name, _ in files] + [([name], False) for name, _ in notices]
    assert [(r["licences"], r["whole_text"]) for r in sorted(found, key=lambda r: r["doc_id"])] == wanted


# Pages made up for the test.
PROSE = "The keeper of the light walked down to the harbour in the morning, and it was the first time that he had left the rock."
POLISH = "Latarnik zszedł rano do portu. Pierwszy raz od wielu lat opuścił skałę, na której mieszkał. Morze było spokojne."
SURROUNDINGS = "<nav><a href='/'>Home</a></nav>{}<footer><p>Imprint and contact</p></footer>"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<form id='aspnetForm'>" + SURROUNDINGS.format(f"<div><p>{PROSE}</p></div>") + "</form>", PROSE),
        ("<div class='has-sidebar'>" + SURROUNDINGS.format(f"<article><p>{PROSE}</p></article>") + "</div>", PROSE),
        ("<div class='no-sidebar'>" + SURROUNDINGS.format(f"<div><p>{PROSE}</p></div>") + "</div>", PROSE),
        (f"<article><header class='entry-header'><h1>The light</h1></header><p>{PROSE}</p></article>", f"The light\n{PROSE}"),
        (f"<html><head><title>No</title><meta charset='utf-8'><body><p>{PROSE}</p>", PROSE),
        (f"<head><script>'<div>'</script><link rel='icon'><div><p>{PROSE}</p></div>", PROSE),
        (SURROUNDINGS.format(f"<div><p>{POLISH}</p></div>"), POLISH),
        (f"<div><p>{PROSE}</p></div><div id='comments'><article class='comment'><p>{PROSE} {PROSE} {PROSE}</p></article></div>", PROSE),
        (f"<article><p>{PROSE}</p></article><div class='related'><article><p>{PROSE[:90]}</p></article></div>", PROSE),
        (f"<article><p>{PROSE}</p><p class='notice-period'>Two months.</p><p class='notice'>Log in.</p></article>", f"{PROSE}\nTwo months."),
        (f"<article><p>{PROSE}</p><div class='share-buttons'>Share</div><div class='share-price'>It rose.</div></article>", f"{PROSE}\nIt rose."),
    ],
)
def test_wrappers_and_open_heads_keep_the_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<script ", "<a ", "<a '\" ", "<! ", "<head ", "<div>x ", "<div><p>&", "<div class='a'><div>x</p></div>"])
def test_page_text_takes_time_in_proportion_to_broken_markup(part):
    began = time.monotonic()
    main_text(part * 50_000)
    assert time.monotonic() - began < 20


def test_filters_judge_rows_with_null_or_repeated_ids_one_by_one(spark):
    other = "a clean text that shares nothing with any of the items and has enough words for a window"
    third = "quite different words stand here so that neither filter takes this row for a copy of another one"
    texts = [(None, PASSAGE), (None, other), (None, third), (1, PASSAGE), (1, other), (2, third), (2, third)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")

    def left(kept):
        return sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)

    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    assert left(without_passages(documents, items)) == sorted([r for r in texts if r[1] != PASSAGE], key=str)
    one_each = sorted([(1, PASSAGE), (1, other), (2, third)], key=str)
    assert left(without_exact_duplicates(documents)) == one_each
    assert left(without_near_duplicates(documents)) == one_each
    no_ids = documents.where("doc_id IS NULL")
    assert without_near_duplicates(no_ids.unionByName(no_ids)).count() == without_exact_duplicates(no_ids.unionByName(no_ids)).count() == 3


def test_licence_scan_takes_time_in_proportion_to_blank_lines(spark):
    text = "\n" * 400_000 + "  * Copyright (c) 2020 A. Author\n" + ISC
    documents = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    began = time.monotonic()
    assert find_licences(documents, bundled_licences(spark)).count() == 1
    assert time.monotonic() - began < 60


def test_counting_tokens_takes_bounded_memory():
    text = "".join(f"word{i % 5000} " for i in range(10_000))
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 85)], names=["text"])
    tracemalloc.start()
    try:
        total = sum(pa.compute.sum(found.column(2)).as_py() for found in language_model._count(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 2 * 85 * 10_001
    assert peak < 200 << 20, f"{peak >> 20} MB for {batch.nbytes >> 20} MB of text"
