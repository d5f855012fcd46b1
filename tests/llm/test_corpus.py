"""The corpus operators on small made-up documents with odd rows, against plain-Python versions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import time

import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import (byte_bpe, exact_dedup, licenses, line_rules, near_dedup, packing, passage_dedup, quality_model,
                        sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, id string, component string"
PROSE = " ".join(f"word{i} follows{i % 7}" for i in range(60))
#: Made up for the tests.
TEXTS = [
    None, "", " \t\n", "one", "one  ", "a b c", "A b C", PROSE, PROSE + ".", PROSE.replace("word30", "changed"),
    "Released under the MIT License.\nAll rights reserved.", "cc by cc by, General Public License", "x" * 5000,
    "the same eight words come again right here now " * 30, "Ünï — “quotes” 　 123 don't  \n\n é", PROSE,
    "You are an idi0t and a mоron", "Put it in the trash can", "| a | b | c |\n" * 10 + "Good line of text ends here.",
    "Before this come other words. " + PROSE + " And after it others.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", len(t or ""), "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i in (16,))) for i in range(len(TEXTS))] + [(3, None, None)],
                                 "doc_id long, quality int, toxic int")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_exact_duplicates(docs):
    found = by_id(exact_dedup.duplicate_groups(docs))
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(TEXTS)}
    for i, text in squeezed.items():
        group = [j for j in squeezed if squeezed[j] == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(group), i == keep)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = by_id(near_dedup.near_duplicates(docs, width=4))
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_blocks_of_a_large_group_find_the_same_components(docs):
    whole = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    cut = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, block_docs=1).collect()}
    assert whole == cut


def test_line_rules(docs):
    found = by_id(line_rules.clean_documents(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), i
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert found[8].kept and not found[18].kept


def test_licenses(docs):
    found = by_id(licenses.detect_licenses(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [j for p in licenses.PHRASES for j in range(len(words)) if words[j:j + len(p.split())] == p.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places)), i
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
    assert found[10].labels == "mit,reserved" and found[11].base_labels == "cc-by,gpl" and found[0].labels == ""


def test_short_licence_statements_need_no_other_word(spark):
    wanted = {"Apache 2.0": "apache-2.0", "MPL 2.0": "mpl-2.0", "BSD 3-Clause": "bsd-3-clause", "WTFPL": "wtfpl", "0BSD": "0bsd",
              "proprietary and confidential": "proprietary", "free and unencumbered software released": "unlicense"}
    rows = licenses.detect_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert {list(wanted)[r.doc_id]: r.labels for r in rows} == wanted and all(r.score > 0 for r in rows)


def test_overlapping_statements_are_both_reported_and_contained_ones_are_not(spark):
    wanted = {
        "may not be copied without warranty of any kind": [("no-warranty", 4, 9), ("proprietary", 0, 5)],
        "the Apache License, Version 2.0 applies": [("apache-2.0", 1, 6)],
        "Apache License, Version 2.0. Also an apache license": [("apache", 7, 9), ("apache-2.0", 0, 5)],
        "GPL 3, gpl v2, gpl 3": [("gpl-2.0", 2, 4), ("gpl-3.0", 0, 2)],
    }
    rows = licenses.detect_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert {list(wanted)[r.doc_id]: sorted((d.label, d.start, d.end) for d in r.detections) for r in rows} == wanted


def test_many_licence_statements_in_one_text(spark):
    text = "MIT License and Apache 2.0 " * 10_000
    row = licenses.detect_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "apache-2.0,mit" and row.n_words == 60_000


def wordings(pattern):
    """Every text that a rule's pattern stands for; of a character class, its first character."""
    pattern = re.sub(r"\[0-9\]\{2\}", "20", re.sub(r"\[sc\]", "s", pattern))
    inner = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if inner:
        choices = inner[1].split("|") + [""] * bool(inner[2])
        return {w for c in choices for w in wordings(pattern[:inner.start()] + c + pattern[inner.end():])}
    if "|" in pattern:
        return {w for part in pattern.split("|") for w in wordings(part)}
    optional = re.search(r"(.)\?", pattern)
    if optional:
        return {w for c in (optional[1], "") for w in wordings(pattern[:optional.start()] + c + pattern[optional.end():])}
    return {pattern}


def test_every_licence_rule_fires_on_its_own_wordings(spark):
    samples = [(label, text) for label, _, pattern, _ in licenses.signature_rules() for text in sorted(wordings(pattern))]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(samples)], "doc_id long, text string")
    found = by_id(licenses.detect_licenses(frame))
    missing = {(label, text, found[i].labels) for i, (label, text) in enumerate(samples) if label not in found[i].labels.split(",")}
    assert not missing


def test_byte_bpe_equals_the_library_and_round_trips(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_bpe.encode_documents(docs)).items():
        assert row.ids == library.encode_ordinary(TEXTS[i] or "")
        assert bytes(row.decoded) == (TEXTS[i] or "").encode()


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, longest=64).collect()
    assert sorted(p.sequence_id for p in pieces) == list(range(len(pieces)))
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum((p.ids for p in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and p.length == len(p.ids) for p in own)


def test_hilbert_curve_moves_to_neighbours():
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda c: sharding.hilbert_position(c, 3))
    assert all(sum(abs(a - b) for a, b in zip(*pair)) == 1 for pair in itertools.pairwise(cells))


def test_shards_are_even_and_gapless(docs):
    rows = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], shards=3).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(TEXTS)


def test_strings_with_a_common_beginning_get_steps_of_their_own(spark):
    rows = [(i, f"common_{'abcdefgh'[i % 8]}") for i in range(80)] + [(80, None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    assert sorted(sharding.text_cuts(frame, "source", 4)) == ["common_b", "common_d", "common_f"]
    cells = {(r.source, r.curve_index) for r in sharding.curve_order(frame, ["source"]).collect()}
    assert len(cells) == 9 and len({index for _, index in cells}) == 8  # NULL shares the lowest step


def test_shards_are_written_in_slot_order(spark, docs, scratch):
    folder = str(scratch / "shards")
    sharded = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], shards=3)
    sharding.write_shards(sharded, folder)
    back = spark.read.parquet(folder)
    assert {(r.doc_id, r.slot) for r in back.where("shard = 1").collect()} == {(r.doc_id, r.slot) for r in sharded.where("shard = 1").collect()}


def test_repeated_passages_go_and_offsets_fit(docs):
    found = by_id(passage_dedup.remove_repeated_passages(docs))
    assert found[7].text == PROSE and found[7].removed == []
    assert found[19].removed_words > 90 and found[19].text.startswith("Before this come other words. ")
    for i, row in found.items():
        rest = TEXTS[i] or ""
        for span in reversed(row.removed):
            rest = rest[:span.start] + rest[span.end:]
        assert rest == row.text


def test_a_passage_repeated_within_one_document_stays_once(spark):
    text = "\n".join([PROSE] * 50)
    row = passage_dedup.remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text.startswith(PROSE) and len(row.text.split()) < 1.25 * len(PROSE.split())
    assert row.removed_words == len(text.split()) - len(row.text.split())


def test_scores_cover_every_row(docs, labels):
    for frame in (quality_model.score_quality(docs, labels), toxicity.score_toxicity(docs, labels)):
        rows = frame.collect()
        assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)


def test_disguised_insults_match_and_harmless_phrases_do_not():
    terms = toxicity.automaton(tuple({**{t: 4.0 for t in toxicity.INSULTS}, **{t: 0.0 for t in toxicity.HARMLESS}}.items()))
    assert toxicity.toxic_weight(TEXTS[16], terms)[0] == 8.0
    assert toxicity.toxic_weight(TEXTS[17], terms)[0] == 0.0


def test_folding_takes_time_in_proportion_to_the_text():
    digits = "0123456789" * 100_000
    started = time.monotonic()
    assert toxicity.fold(digits) == digits and toxicity.fold("a" + "1" * 1_000_000) == "a" + "i" * 1_000_000
    assert time.monotonic() - started < 10


def test_words_of_any_length_are_learned_and_match_whole(spark):
    # Made-up insults: one short, one long.
    texts = [f"{name} you {insult} {name}" for insult in ("zog", "blatherskitely") for name in ("ann", "bob", "cy", "dee", "eve", "flo", "gus", "hal", "ike")]
    clean = [f"{name} has a {thing}" for name in ("ann", "bob", "cy", "dee") for thing in ("zogglebox", "chair", "table", "window")]
    texts = [t.replace("you", word) for t in texts for word in ("what", "such", "silly")]
    sample = spark.createDataFrame([(t, 1) for t in texts] + [(t, 0) for t in clean], "text string, label int")
    sample = sample.unionByName(spark.createDataFrame([(f"{w} what such silly ann bob cy dee eve flo gus hal ike", 0) for w in range(60)], sample.schema))
    more = spark.createDataFrame([(f"{a}{b} {insult}", 1) for insult in ("zog", "blatherskitely") for a in "qwrtp" for b in "aeiou"], sample.schema)
    stems, words = toxicity.learned_terms(sample.unionByName(more))
    assert "zog" in words and "blatherskitely" in words
    terms = toxicity.automaton(tuple({**stems, **words}.items()), frozenset(words))
    assert toxicity.toxic_weight("You z0g!", terms)[0] > 0 and toxicity.toxic_weight("a zogglebox", terms)[0] == 0


@pytest.mark.parametrize("score, label", [(quality_model.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, sf001, score, label):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(f"{label} is not null")
    rows = score(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r[label] for r in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize("operator", [
    exact_dedup.duplicate_groups, near_dedup.near_duplicates, line_rules.clean_documents, licenses.detect_licenses,
    byte_bpe.encode_documents, packing.pack_documents, passage_dedup.remove_repeated_passages,
    lambda d: sharding.hilbert_shards(d, ["lang", "n_chars"]),
    lambda d: quality_model.score_quality(d, d.selectExpr("doc_id", "1 as quality")),
    lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 as toxic")),
])
def test_empty_table(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0
