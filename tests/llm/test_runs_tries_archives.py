"""Periodic runs, prefix tries and web archives against plain Python versions, over small made-up rows."""

import hashlib
import io
import re
import zipfile
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from dimloom.llm import periodic_runs, prefix_trie, web_archives
from dimloom.workspace import new_run_dir


def all_runs(words, shortest, times):
    """Every run, by trying every period at every place."""
    found = set()
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + r] for i in range(start, start + length - r)) for r in range(1, q))
            if end > start and length >= max(shortest, times * q) and not smaller:
                found.add((start, length, q))
            start = end + 1 if end == start else end
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3):
        for _ in range(60):
            texts = [rng.integers(0, letters, rng.integers(0, 60)).tolist() for _ in range(4)]
            if letters > 1:
                texts[0] += (texts[1][:7] or [1]) * 5
            words = [w for i, t in enumerate(texts) for w in [*t, -1 - i]]
            owner = np.repeat(range(4), [len(t) + 1 for t in texts])
            expected, start = [], 0
            for t in texts:
                expected += [(start + s, length, q) for s, length, q in all_runs(t, 5, 3)]
                start += len(t) + 1
            assert periodic_runs.find_runs(np.array(words), owner, 5, 3).tolist() == [list(r) for r in expected]


def test_report_of_looping_texts(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n", "one", "a " * 24, "a " * 23, "é b\x0bc " * 9 + "x " + "é b\x0bc " * 9, "long " * 30_000]
    texts += [" ".join([*map(str, rng.integers(0, 9, 40)), *("u v w x".split() * 7), *("u v".split() * 14)]) for _ in range(5)]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*texts, *texts])], "doc_id long, text string, runs int")
    rows = periodic_runs.run_report(frame).collect()
    assert len(rows) == 2 * len(texts) and periodic_runs.run_report(frame.limit(0)).count() == 0
    for row in rows:
        text = texts[row.doc_id % len(texts)] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words, 24, 3)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        assert tuple(row) == (
            row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest(),
        )


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = sorted(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(ids) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        numbers = len(ids), len(children[node]), leaves[node], saved[node]
        rows.append((ids[0], len(node), parent, *numbers, hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]].append(node)
    return sorted(rows)


def test_trie_equals_plain_version(spark):
    rng = np.random.default_rng(6)
    # Made-up chats: few different turns, so that many conversations begin alike; some have none.
    said = [("user", "hi there"), ("assistant", "hi"), ("user", ""), ("", "hi there x"), ("us", "er hi")]
    chats = {c: [said[i] for i in rng.integers(0, 5, rng.integers(0, 6))] for c in range(300)}
    chats |= {c: said[:3] for c in range(5000, 14000, 7)}
    rows = [(c, None if i == 0 else i, r or None, t or None, i) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect())) == plain_trie(chats)
    spoken = {c: turns for c, turns in chats.items() if turns}
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns.union(turns.limit(0))).collect())) == plain_trie(spoken)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    nameless = prefix_trie.prefix_trie(turns.selectExpr("null conv_id", "turn", "role", "text").limit(3)).collect()
    assert [r.n_convs for r in nameless] == [1] * 4


def test_pages_return_from_archives(spark):
    long, other = "é" * 600, "x\r\n\r\nWARC/1.1 " * 100
    urls = ["http://a.example/x?y", None, "http://[broken", "two\nlines", ""]
    htmls = [None, "", "short", "short", long, long, long, other, long + "1", other]
    rows = [(i, urls[i % 5], html, "x") for i, html in enumerate(htmls)] + [(6, urls[1], long, "x"), (None, None, long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    packages = web_archives.write_packages(pages, new_run_dir(spark, "test-pages"))
    found = web_archives.page_report(packages).collect()
    newest = {h: max(i for i, _, x, _ in rows if i is not None and x == h) for h in (long, other, long + "1")}
    expected = []
    for page_id, _, html, _ in rows:
        payload, kept = (html or "").encode(), newest.get(html, page_id)
        kind = ("response", None) if kept == page_id else ("revisit", kept)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    read = {(r.record_id, r.url) for r in web_archives.read_packages(packages).collect()}
    assert ("urn:page:0", urls[0]) in read and ("urn:page:1", None) in read and ("urn:page:3", "two%0Alines") in read
    none = web_archives.write_packages(pages.limit(0), new_run_dir(spark, "test-pages"))
    assert none.count() == 0 and web_archives.page_report(none).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_packages(wide, monkeypatch):
    if wide:  # so that the standard library writes 64-bit records for small archives too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("archive/é.warc", b"WARC/1.1 first, PK\5\6")
        package.writestr("squeezed", b"x" * 999, zipfile.ZIP_DEFLATED)
        package.writestr("archive/empty", b"")
        package.comment = b"PK\5\6 a comment with the signature of an end record" if not wide else b""
    file = pa.BufferReader(out.getvalue())
    members = web_archives.package_members(file)
    assert list(members) == ["archive/é.warc", "squeezed", "archive/empty"]
    first = members["archive/é.warc"]
    assert web_archives._read(file, web_archives.member_start(file, first), first.size) == b"WARC/1.1 first, PK\5\6"
    with pytest.raises(ValueError):
        web_archives.member_start(file, members["squeezed"])
    with pytest.raises(ValueError):
        web_archives.package_members(pa.BufferReader(b"no archive"))
