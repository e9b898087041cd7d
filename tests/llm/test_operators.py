"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows."""

import hashlib
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from postweave.llm import (components, html_text, licenses, minhash, mixing, ngram_trie, packing,
                           quality, repeats, simhash, toxicity)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(None, None, None), (None, "no id here", "a"), (1, None, "a"), (2, "", None), (3, " \t\n", "b"), (4, "one", "b"),
       (4, "one", "b"), (4, "other text", "c"), (5, "long word " * 30_000, "c"), (6, "naïve café 漢字 " * 9, "é")]


def texts(seed, count):
    """Made-up prose with shared passages, near copies and copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéf") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.randint(30, 120))) for _ in range(8)]
    out = []
    for i in range(count):
        kind, text = rng.random(), rng.choice(base)
        if kind < 0.3:
            text = " ".join(word() for _ in range(rng.randint(0, 150)))
        elif kind < 0.7:
            cut = rng.randint(0, 100)
            text = word() + text[cut:cut + rng.randint(90, 400)] + "\n" + rng.choice(base)[:rng.randint(0, 300)]
        elif kind < 0.8:
            text = (word() + " ") * rng.randint(50, 120)
        out.append((i * 2, text, f"s{i % 5}"))
    return out


@pytest.fixture(scope="module")
def rows():
    return texts(3, 120)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn(
        "size", F.lit("clash")).withColumn("row", F.lit(1)).withColumn("score", F.lit("x"))


def test_repeats_equal_brute_force(spark, rows):
    seen, want = set(), {}
    for doc, text, _ in sorted(rows):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(frame(spark, rows).repartition(5)).collect()}
    assert got == want


def test_maximal_repeats_list_every_occurrence():
    data = np.frombuffer(b"xabcabcyabc", np.uint8)
    starts = np.arange(len(data))
    order, common = repeats.suffix_array(data, starts, np.full(len(data), len(data)), np.zeros(len(data), np.int64))
    left = np.where(starts > 0, data[starts - 1].astype(np.int64), -1)[order]
    found = {(length, tuple(sorted(order[a:b + 1].tolist()))) for a, b, length in repeats.maximal_repeats(common, left, 2)}
    assert found == {(3, (1, 4, 8))}


def test_simhash_groups_equal_brute_force(spark, rows):
    def reference(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc: reference(text) for doc, text, _ in rows}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_elias_fano_finds_exactly_its_values():
    rng = np.random.default_rng(1)
    for top in (50, 10 ** 6, 2 ** 64 - 1):
        values = np.unique(rng.integers(0, top, 300, np.uint64, endpoint=True))
        keys = np.concatenate([values, rng.integers(0, top, 300, np.uint64), [np.uint64(top)]])
        want = [int(np.searchsorted(values, k)) if k in values else -1 for k in keys]
        assert ngram_trie.EliasFano(values).find(keys).tolist() == want
        rising = np.sort(rng.integers(0, top, 300, np.uint64, endpoint=True))
        assert (ngram_trie.EliasFano(rising)[np.arange(300)] == rising).all()


def trigram_chances(docs, sizes=(0.75, 0.85)):
    """Probability of every token of ``docs`` by plain dictionaries; ``docs`` are (held out, words) in lists."""
    rounded = lambda p: float(ngram_trie.restore(ngram_trie.quantise(np.array([p])))[0])
    learned = [ws for held, ws in docs if not held]
    single = Counter(w for ws in learned for w in ws)
    total, once, twice = sum(single.values()), *(sum(c == n for c in single.values()) for n in (1, 2))
    less = once / (once + 2 * twice) if twice else 0.75
    after = {}
    for ws in learned:
        for i, w in enumerate(ws):
            after.setdefault((ws[i - 1] if i else None,), Counter())[w] += 1
            if i:
                after.setdefault((ws[i - 2] if i > 1 else None, ws[i - 1]), Counter())[w] += 1

    def chance(context, w):
        if not context:
            return (max(single[w] - less, 0) + less * len(single) / (len(single) + 1)) / total
        shorter, seen = chance(context[1:], w), after.get(context)
        if not seen:
            return shorter
        shares = {x: rounded((c - sizes[len(context) - 1]) / seen.total()) for x, c in seen.items()}
        return shares.get(w, 0) + (1 - sum(shares.values())) * shorter
    return chance, single


def test_trie_level_sums_to_one_and_is_smaller_than_its_keys():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 50_000 << 32, 200_000, np.uint64))
    owner, following = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
    level = ngram_trie.Level(50_000, owner, following, rng.zipf(1.5, len(keys)).clip(max=10 ** 6), 0.75)
    contexts = np.arange(50_000)
    found = level.find(contexts, np.bincount(owner, minlength=50_000), following)
    assert (found == np.arange(len(keys))).all()
    sums = np.bincount(owner, ngram_trie.restore(level.share(found)), 50_000) + level.left(contexts) / ngram_trie.LEFT_STEPS
    assert abs(sums - 1).max() < 2e-5
    assert level.find(np.array([-1]), np.array([1]), following[:1]).tolist() == [-1]
    assert level.nbytes < keys.nbytes


def test_toxicity_on_held_out_texts():
    rng = random.Random(4)
    # Made-up texts; "grubbish" and its forms stand for insults.
    plain = lambda: [f"w{rng.randint(0, 300)}" for _ in range(40)]
    toxic = lambda: plain() + [rng.choice(["grubbish", "Grubbing,", "grubbed"])]
    positive, unlabelled = [" ".join(toxic()) for _ in range(200)], [" ".join((toxic if rng.random() < 0.2 else plain)()) for _ in range(800)]
    score = toxicity.fit(positive, unlabelled, 0.2).scorer()
    assert all(score(" ".join(toxic())) >= 0.5 for _ in range(50))
    assert all(score(" ".join(plain())) < 0.5 for _ in range(50))
    assert 0 <= score("") < 0.5


def test_packing_is_an_exact_partition_of_all_tokens(spark, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = {d: tokenizer.encode(t, add_special_tokens=False).ids + [1] for d, t, _ in rows}
    import zlib
    got = packing.pack(frame(spark, rows), folder, max_tokens=64).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        ids = np.array(want[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and r.doc_tokens == len(want[r.doc_id])
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in [*by_doc.values(), *by_sequence.values()]:
        spans.sort()
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1].tolist()]
    assert {d: sum(n for _, n in s) for d, s in by_doc.items()} == {d: len(i) for d, i in want.items()}
    lengths = [sum(n for _, n in s) for s in by_sequence.values()]
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths)


def test_line_quality_counts_equal_brute_force(spark, rows):
    got = {r.doc_id: r for r in quality.quality_report(frame(spark, rows)).collect()}
    for doc, text, _ in rows:
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_menus_go_and_prose_stays(spark):
    prose = "Chapter One\n\nThe ship left at noon / in fog, and nobody saw it again.\nShe wrote it down.\nThe End"
    menu = ["Home", "", "About us", "Our shoes", "Returns", "Gift cards"]
    texts = [prose, "\n".join([prose, *menu, "It was late."]), "Home / Products / Shoes\n" + prose,
             "Home About Products News Contact\n" + prose, "\n".join(f"Item {i}" for i in range(60))]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.clean_text for r in quality.clean_lines(made).orderBy("doc_id").collect()]
    # The last line of the prose is short as well, so it belongs to the menu right after it.
    assert got == [prose, prose.removesuffix("\nThe End") + "\nIt was late.", prose, prose, ""]
    assert not quality.quality_report(made).where("doc_id = 4").first().kept


def test_fingerprints_estimate_common_shingles(spark, rows):
    got = {r.doc_id: r for r in minhash.fingerprint_report(frame(spark, rows)).collect()}
    order = sorted(rows)
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [WORDS.findall(t)] for i in range(max(1, len(w) - 4)) if w}
    errors = []
    for (doc, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        errors.append(got[doc].near_edited - (len(a & b) / len(a | b) if a | b else 1))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.3


def test_mix_meets_targets(spark, rows):
    got = mixing.mix_report(frame(spark, rows)).collect()
    source = {d: s for d, _, s in rows}
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    targets = {source[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


def test_mix_takes_what_its_report_says_in_order_of_words(spark):
    # Made-up sources; one document holds most words of its source.
    docs = [(i, f" w{i}" * (2000 if i == 7 else 10), "ab"[i % 2]) for i in range(60)]
    made = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3)
    report = mixing.mix_report(made).collect()
    out = [(r.doc_id, len(WORDS.findall(r.text)), r.source) for r in mixing.mix(made).collect()]
    taken = Counter()
    for doc, words, _ in out:
        taken[doc] += words
    assert {r.doc_id: r.taken for r in report} == {d: taken[d] for d, _, _ in docs}
    due = sorted((at, r.doc_id) for r in report for at in r.positions)
    assert Counter(d for _, d in due) == Counter(d for d, _, _ in out)
    for k, source in enumerate("ab"):
        start, end = mixing.SCHEDULES[k]
        total, before = sum(n for _, n, s in out if s == source), 0
        moments = [at for at, d in due if "ab"[d % 2] == source]
        for at, n in zip(moments, [n for _, n, s in out if s == source], strict=True):
            assert (2 * start * at + (end - start) * at * at) / (start + end) == pytest.approx(before / total)
            before += n


def test_sequences_follow_the_written_order(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    docs = spark.range(0, 400, 1, 8).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), int(id) + 1) as text")
    docs.write.parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        read = spark.read.parquet(str(tmp_path / "docs"))
        ordered = corpus_pipeline.as_written(read)
        assert [r.doc_id for r in ordered.select("doc_id").collect()] == list(range(400))
        got = packing.pack(ordered, os.environ["TOKENIZER_DIR"], max_tokens=64, group_tokens=1).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    docs_in_order = [r.doc_id for r in sorted(got, key=lambda r: (r.sequence_id, r.offset))]
    assert docs_in_order == sorted(docs_in_order)


def test_filter_on_a_quality_report_repeats_no_rule(spark, rows):
    report = quality.quality_report(frame(spark, rows))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(report.where("kept")).count("split(") == plan(report).count("split(")
    kept = [r for r in report.collect() if r.kept]
    assert sorted(report.where("kept").collect()) == sorted(kept) != []


def test_html_layout():
    page = ("<title>no</title>Hi <b>there</b><p>One<p hidden>no<p>Two<br>three<ul><li>a<li>b</ul>"
            "<table><tr><th>Name<th>n<tr><td>fig<td>12</table>end")
    assert html_text.visible_text(page) == "Hi there\n\nOne\n\nTwo\nthree\n\n- a\n- b\n\nName  n\nfig   12\n\nend"


@pytest.mark.parametrize("page, text", [
    ("<table><tr><form><td>a<td>b</form><tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<table><tbody><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<table><td>a<tbody><tr><td>b</table>", "a\nb"),
    ("<table><tbody>one <tr>two<td>a</table>", "one two\na"),
    ("<table><tr><td>a<table><td>b</table><td>c</table>", "a  c\nb"),
    ("<i>" * 300 + "a<script>no</script><b hidden><b>no</b>no</b> b<style>no</style>", "a b"),
    ("<html><head><title>t</title><p>Hello</p></html>", "Hello"),
    ("<head><meta charset=utf-8><script>no</script> Hello <b>you</b>", "Hello you"),
    ("<head><style>no</style><link><noscript>no</noscript></head><body>a</body>", "a"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td colspan=2>a long heading<tr><td>1<td>2</table>", "a long heading\n1  2"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\nd"),
    ("<table><tr><td colspan=0>a<td colspan=x>b<tr><td>c<td>d</table>", "a  b\nc  d"),
    ("Size <select><option>S<option selected>M<option>L</select>.", "Size M."),
    ("<select multiple><optgroup><option>S</optgroup><option>M</select>", "S M"),
    ("Note <textarea>all fine</textarea> now", "Note all fine now"),
    ("<div>" * 300 + "a<div hidden><div>no</div>no</div>b" + "</div>" * 300 + "c", "ab\nc"),
])
def test_html_shows_all_visible_text_and_no_hidden(page, text):
    assert html_text.visible_text(page) == text


def test_licence_families():
    model = licenses.fit(["The cat sat on the mat.", "Versions of this work vary."] * 20)
    for family, notices in licenses.TEMPLATES.items():
        assert model.families[int(model.probabilities(licenses.features(notices[0])).argmax())] == family
    assert model.probabilities(licenses.features("An ordinary line about the weather."))[0] > 0.5


def test_wrapped_licence_notices():
    finder = licenses.Finder(licenses.fit(["The cat sat on the mat.", "Versions of this work vary."] * 20), 0.6)
    for family, notices in licenses.TEMPLATES.items():
        for notice in notices:
            lines = textwrap.wrap(notice, 72 if len(notice) > 90 else len(notice) * 2 // 3,
                                  break_on_hyphens=False, break_long_words=False)
            text = "\n".join(["/* A tool for maps.", " *", *(f" * {line}" for line in lines), " */", "int main() {"])
            found = finder.notices(text)
            assert [f[2] for f in found] == [family], notice
            assert found[0][:2] == (2, 1 + len(lines)), notice
    assert finder.notices("The cat sat on the mat.\nIt was a free work day\nfor the general public.") == []


def test_licences_in_other_words_denied_and_unlisted():
    rng = random.Random(8)
    plain = [" ".join(rng.choice("the a map river of work free public is under version to in".split()) for _ in range(9))
             for _ in range(400)]
    finder = licenses.Finder(licenses.fit(plain), 0.6)
    for text, family in {
        "Distributed under the MIT license, see LICENSE.": "MIT",
        "This software is available under the Mozilla Public License 2.0": "MPL",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
        "This server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
        "Available under the Eclipse Public License 2.0.": "EPL",
        "This project is not licensed under the terms of the MIT license.": None,
        "Not licensed under the GNU General Public License, version 3.": None,
        "Licensed under the Boost Software License, Version 1.0.": None,
        "Licensed under the European Union Public Licence 1.2.": None,
        "SPDX-License-Identifier: BSL-1.0": None,
    }.items():
        assert [n[2] for n in finder.notices(text)] == ([family] if family else []), text


def test_licence_background_is_bounded_however_often_a_text_occurs(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(licenses, "fit", seen.append)
    rows = [(i, f"line {i % 1500}\nmore") for i in range(3000)] + [(None, None), (1, "")]
    licenses.train(spark.createDataFrame(rows, "doc_id long, text string"), background=300)
    assert 50 < len(seen[0]) == len(set(seen[0])) < 300
