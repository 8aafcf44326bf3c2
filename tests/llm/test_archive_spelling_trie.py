"""The page archive, spelling variants and the conversation tree against brute-force versions.

All pages, words and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from dnstally.llm.archive import export_warc, read_archive, write_archive
from dnstally.llm.conversation_trie import prefix_trie
from dnstally.llm.spelling import FORM_RATIO, LEAST_COUNT, document_words, spelling_variants

PAGES = [
    (3, "http://a/?q=x y", "<p>été</p>\r\n\r\nWARC/1.1\r\n"),
    (1, "http://b", "<p>été</p>\r\n\r\nWARC/1.1\r\n"),
    (2, None, None),
    (5, "http://c", ""),
    (None, "http://d", "<p>other</p>"),
    (7, "http://e", "long " * 100_000),
    (7, "http://e", "long " * 100_000),
]


def _pages(spark):
    # The extra columns have names that the archive uses itself.
    rows = [(*page, "x", 0) for page in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, n_records int")


def test_an_archive_gives_back_every_record(spark, tmp_path):
    write_archive(_pages(spark), str(tmp_path / "archive"))
    records = read_archive(spark, str(tmp_path / "archive"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        kind = ("response", None) if page_id == first else ("revisit", str(first))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((None if page_id is None else str(page_id), payload, len(payload), digest, *kind, True))
    got = records.select("page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
    found = [(r[0], bytes(r[1]), *r[2:]) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4


def test_exported_files_are_warc(spark, tmp_path):
    write_archive(_pages(spark), str(tmp_path / "archive"), least_bytes=1)
    export_warc(read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "warc"))
    kinds = Counter()
    for file in Path(tmp_path / "warc").glob("part-*"):
        content = gzip.decompress(file.read_bytes())
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"])
            body, end, content = rest[:length], rest[length : length + 4], rest[length + 4 :]
            assert head.startswith(b"WARC/1.1\r\n") and end == b"\r\n\r\n"
            http, _, payload = body.partition(b"\r\n\r\n")
            assert http.startswith(b"HTTP/1.1 200 OK")
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            kinds[fields["WARC-Type"]] += 1
    # Empty payloads are too small to be shared here.
    assert kinds == {"response": 6, "revisit": 1}


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    write_archive(_pages(spark).limit(1), str(tmp_path / "one"))
    payloads = spark.read.parquet(str(tmp_path / "one/payloads")).withColumn("payload", F.lit(b"damaged"))
    payloads.write.parquet(str(tmp_path / "two/payloads"))
    spark.read.parquet(str(tmp_path / "one/headers")).write.parquet(str(tmp_path / "two/headers"))
    assert [r["intact"] for r in read_archive(spark, str(tmp_path / "two")).collect()] == [False]
    write_archive(_pages(spark).limit(0), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).count() == 0


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_a_comparison_of_all_words(spark):
    random.seed(5)
    words = {"".join(random.choices("abé", k=random.randint(6, 8))): random.choice([4, 5, 6, 30, 200]) for _ in range(400)}
    words |= {"aaaaaa": 1000, "aaaaaaa": 50, "short": 99}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}

    n = {w: c for w, c in words.items() if len(w) >= 6 and c >= LEAST_COUNT}
    near = {w: [v for v in n if _one_edit_apart(w, v)] for w in n}
    form = {w: min((v for v in near[w]), key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= FORM_RATIO * n[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = [("Straße, ÉTUDIER x2y abcdef-ABCDEF",), (None,), ("",), ("kurz",)]
    found = document_words(spark.createDataFrame(texts, "text string"))
    assert sorted(r["word"] for r in found.collect()) == ["abcdef", "abcdef", "straße", "ÉtudiÉr".replace("iÉr", "ier")]


def _brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return own + sum(map(saved, children[node]))

    rows = []
    for node, ids in list(members.items()):
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append(
            (min(ids), len(node), parent, len(ids), len(children[node]), leaves(node), saved(node), hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(rows, key=str)


def test_conversation_tree_matches_brute_force(spark):
    random.seed(3)
    conversations = {i: [random.choice([("user", "hé"), ("user", "b"), ("", "")]) for _ in range(random.randint(0, 5))] for i in range(900)}
    # Many equal conversations, and one that no other begins like.
    conversations |= {i: [("user", "same"), ("assistant", "answer")] for i in range(1000, 2000)}
    conversations[5000] = [("user", f"turn {i}") for i in range(40)]
    rows = [(c, None if i == 0 else i, role or None, text or None, 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 9)], "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = prefix_trie(turns, ids).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == _brute_trie(conversations)
    assert prefix_trie(turns.limit(0)).count() == 0
