"""The document operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sedge.llm import (fingerprints, language, line_duplicates, mixing, near_duplicates, packing, quality_rules,
                       token_counts, tokens, toxicity, web_archives)
from tests.llm.rows import ODD_TEXTS, prose, table, words


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(text, *places):
    """``text`` with a few words replaced."""
    parts = text.split(" ")
    for place in places:
        parts[place] = "changed"
    return " ".join(parts)


def test_quality_measures_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    docs = docs.union(table(spark, ODD_TEXTS).selectExpr("doc_id + 1000000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in quality_rules.clean_lines(docs, "doc_id").collect():
        found = tokens_of(texts[row.doc_id])
        lines = [x for x in texts[row.doc_id].split("\n") if tokens_of(x)]
        runs = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", texts[row.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (row.kept and row.base_failed)


def test_quality_rules_drop_junk_and_keep_prose(spark):
    menu = "\n".join(" | ".join(words(k, 20)) for k in range(4))
    docs = table(spark, [prose(1), prose(2) + "\nAll rights reserved.", menu, prose(3, 20) + "\n" + menu, None])
    kept = {r.doc_id: r for r in quality_rules.drop_poor_documents(docs).collect()}
    assert set(kept) == {0, 1} and kept[0].text == prose(1) and kept[1].text == prose(2) and kept[1].n_chars == len(prose(2))


def test_prose_may_mention_boilerplate_phrases(spark):
    # Made-up texts: one long line, and one with a notice of its own.
    long_line = " ".join([*words(4, 60), "the privacy policy and terms of use", *words(5, 60)])
    docs = table(spark, [long_line, prose(6) + "\nWe use cookies. Read our Privacy Policy."])
    assert {r.doc_id: r.text for r in quality_rules.drop_poor_documents(docs).collect()} == {0: long_line, 1: prose(6)}


def test_near_duplicates_match_brute_force(spark):
    base = prose(1)
    texts = [base, edited(base, 40), prose(2), base.upper(), edited(base, 40, 60), edited(prose(2), 10, 30, 50, 70, 90), *ODD_TEXTS, "One TWO three"]
    sets = []
    for text in texts:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in tokens_of(text)]
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_line_duplicates(spark):
    shared = " ".join(words(5, 150))

    near = edited(shared, 70)
    texts = [f"{prose(1, 20)}\n{shared}", f"{shared.upper()}!\n{prose(2, 20)}", f"{prose(3, 20)}\n{near}", shared, "Yes.", "Yes.", None, ""]
    kept = {r.doc_id: r.text for r in line_duplicates.drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: prose(2, 20), 2: prose(3, 20), 4: "Yes.", 6: None, 7: ""}


def test_lines_with_edited_words_are_found(spark):
    """One random edit per line of each length, and the most edits allowed in longer ones."""
    pick = random.Random(3)
    pairs, lengths = [], [n for n in (10, 11, 12, 15, 19, 20, 30, 45, 60, 100) for _ in range(20)]
    for k, n in enumerate(lengths):
        line, edits = words(1000 + k, n), 1 if k % 2 else n // 10
        other = list(line)
        for place in pick.sample(range(n), edits):
            other[place] = "changed"
        if edits == 1 and k % 4 == 1:
            other.remove("changed")
        pairs.append((" ".join(line), " ".join(other)))
    far = [edited(" ".join(words(2000 + n, n)), *range(0, n, 8)) for n in (20, 60)]
    texts = [a for a, _ in pairs] + [" ".join(words(2000 + n, n)) for n in (20, 60)] + [b for _, b in pairs] + far
    rows = {r.doc_id: r.group_doc_id for r in line_duplicates.line_groups(table(spark, texts)).collect()}
    assert rows == {i + side: i for i in range(len(pairs)) for side in (0, len(pairs) + 2)}


def test_lines_repeated_within_their_first_document(spark):
    line, other = " ".join(words(6, 12)), " ".join(words(7, 12))
    docs = table(spark, [f"{line}\n{other}\n{line}\n{line}", f"{prose(8, 20)}\n{line}"])
    assert {r.doc_id: r.text for r in line_duplicates.drop_repeated_lines(docs).collect()} == {0: f"{line}\n{other}", 1: prose(8, 20)}


def test_short_texts_fill_their_fingerprint_evenly(spark):
    """Texts of four runs: no borrowed value fills most of the bins."""
    docs = table(spark, [" ".join(words(500 + k, 8)) for k in range(40)])
    digits = [r.d for r in fingerprints.with_digits(docs, "text", "d").select("d").collect()]
    most = [max(map(d.count, set(d))) for d in digits]
    assert all(len(d) == 128 and None not in d for d in digits) and sum(most) / len(most) < 64


def test_packing_is_an_exact_round_trip(spark):
    texts = [prose(k, 20 * (k % 9 + 1)) for k in range(40)] + [prose(50, 2500)] + ODD_TEXTS
    vocabulary = tokens.default_vocabulary()
    known = Tokenizer.from_file(vocabulary)
    placed = packing.place_pieces(packing.token_pieces(table(spark, texts), vocabulary)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in placed:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [0]
        rows = sorted(by_document[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.token_ids for r in rows), "<u4").tolist() == ids
        assert all(r.length == 2048 for r in rows[1:]) and [r.start for r in rows] == np.cumsum([0, *[r.length for r in rows]])[:-1].tolist()
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows])
        assert ends[-1] <= 2048 and [r.offset for r in rows] == [0, *ends[:-1]]
    assert len(by_sequence) <= -(-sum(r.length for r in placed) // 2048) + 1
    assert packing.pack_documents(table(spark, [])).count() == 0


def test_plan_uses_every_length_once():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 2049, 5000), minlength=2049)
    used = np.zeros(2049, dtype=int)
    for lengths, count in packing.plan(histogram):
        assert sum(lengths) <= 2048 and count > 0
        for length in lengths:
            used[length] += count
    assert (used == histogram).all()


def test_fingerprints(spark):
    texts = [prose(k, 200) for k in range(30)] + [prose(0, 200), *ODD_TEXTS]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        moved = len(text) // 3
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - moved] + following[:moved]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[30].fingerprint
    assert rows[0].near_next < 0.1  # follows an odd text
    assert 0.35 < np.mean([rows[i].near_edited for i in range(30)]) < 0.65  # two thirds of the text stay: half of all runs


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_token_spans_and_counts(rule):
    vocabulary = tokens.default_vocabulary()
    for text in ["héllo wörld\nfoo\n\nbär 日本😀😀\n", "don't stop\n  now 日本語", "a", ""]:
        known = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False)
        start, end = token_counts.token_spans(vocabulary, text)
        assert list(zip(start.tolist(), end.tolist())) == known.offsets
        place = {"first": lambda a, b: a, "last": lambda a, b: b - 1, "middle": lambda a, b: (a + b - 1) // 2}[rule]
        sections = token_counts.line_sections(text)
        expected = [sum(a <= place(*span) < b for span in known.offsets) for a, b in sections.tolist()]
        assert token_counts.count_tokens(vocabulary, text, sections, rule).tolist() == expected and sum(expected) == len(known.ids)


def test_mixing_targets(spark):
    sources = ["b"] * 100 + ["a"] * 40 + ["c"] * 5 + [None] * 30 + ["empty"] * 2
    docs = table(spark, [prose(i, 60) if s != "empty" else "" for i, s in enumerate(sources)], source=sources)
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_rates(sized).collect()}
    # Weights: a 1, b 2, c 3, empty 1, null 2; c and null stop at three times their size.
    total = 175 * 60
    free = total - 3 * 5 * 60
    share = free / 5
    assert targets["c"] == (300, 900) and targets["empty"] == (0, 0)
    assert targets["a"][1] == pytest.approx(share) and targets["b"][1] == pytest.approx(2 * share) and targets[None][1] == pytest.approx(2 * share)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter(r.source for r in mixed.collect())
    for source, (_, target) in targets.items():
        assert source == "empty" or abs(60 * taken[source] - target) <= 240
    assert sorted(mixed.select("doc_id").collect()) == sorted(mixing.mix_documents(docs).select("doc_id").collect())


def test_held_out_toxicity_and_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    scored = [r for r in toxicity.document_toxicity(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scored)
    right = Counter((labels[r.doc_id], r.predicted) for r in scored)
    assert right[1, 1] > 0.85 * (right[1, 1] + right[1, 0]) and right[0, 1] < 0.02 * (right[0, 0] + right[0, 1])
    langs = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    predicted = [r for r in language.document_languages(spark, f"{data_root}/sf0.1").collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in predicted]) > 0.98


def test_learned_operators_on_odd_and_empty_rows(spark):
    docs = table(spark, ODD_TEXTS)
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    rows = {r.doc_id: r for r in language.predict_languages(docs, model, "doc_id").collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"] and rows[0].score == 0
    assert language.fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.predict_languages(docs, None, "doc_id").collect()} == {"und"}
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.fit_toxicity(docs, labels) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None, "doc_id").collect()} == {0.0}


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    html = ["<p>" + prose(1, 400) + "</p>", "short", None, "é" * 700]
    pages = [(i, f"http://www.site{i % 3}.example/p{i % 7}?q", html[i % 4]) for i in range(50)] + [(99, None, html[0])]
    archives = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = web_archives.capture_histories(web_archives.read_runs(archives)).collect()
    assert [(r.url_key, r.captured_at) for r in rows] == sorted((r.url_key, r.captured_at) for r in rows)
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    for page_id, _, text in pages:
        payload = (text or "").encode()
        holder = max(p for p, _, t in pages if t == text)
        revisit = len(payload) >= 1000 and holder != page_id
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", holder) if revisit else ("response", None))


def test_loser_tree_merges_runs():
    runs = [sorted(np.random.default_rng(k).integers(0, 40, k % 5 * 3).tolist()) for k in range(9)]
    rows = [[{"url_key": "a", "captured_at": x, "page_id": x} for x in run] for run in runs]
    assert [r["page_id"] for r in web_archives.merge_runs(iter(run) for run in rows)] == sorted(sum(runs, []))


def test_word_edits():
    assert line_duplicates.word_edits("a b c d".split(), "a x c".split()) == 2
    assert line_duplicates.word_edits([], ["a"]) == 1 and line_duplicates.word_edits(["a"], []) == 1


def test_term_rows_survive_sliced_batches():
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1, 1]), pa.array(["x y", None, "some words here"])], ["toxic", "text"]).slice(1)
    assert sum(b.num_rows for b in toxicity._term_sets(iter([batch]))) == 2


def test_links_left_out_of_a_failed_tree_are_found(spark):
    """Chains of texts: neighbours are alike, texts further apart less and less, so some close signatures fail the full check."""
    chains = []
    for k in range(12):
        text = prose(100 + k, 120)
        for step in range(8):
            chains.append(text)
            text = edited(text, *(step * 14 + i for i in (0, 6)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (tokens_of(t.lower()) for t in chains)]
    component = list(range(len(chains)))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b in range(a // 8 * 8, a // 8 * 8 + 8):
                if 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicate_groups(table(spark, chains)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
