"""Collocations, periodic runs and common lines on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import collocations, line_dedup, periodic_runs

#: Columns that clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, id long, line int, phrase string, n long, runs int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts, langs=("en",)):
    rows = [(i, text, langs[i % len(langs)], 7, 7, "x", 7, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def strongest_phrases(rows, at_least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= at_least}
        ranked = []
        for phrase, a in candidates.items():
            inside = [b for longer, b in candidates.items() if len(longer) > len(phrase)
                      and phrase in [longer[i:i + len(phrase)] for i in range(len(longer) - len(phrase) + 1)]]
            if all(100 * b < 80 * a for b in inside):
                cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_equal_counting_everything(spark, shards):
    draw = random.Random(shards)
    words = ["the", "The", "red", "fox", "São", "Paulo", "new", "york", "City", ".", ",", "\n", "\t", "a b"]
    texts = [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(60))) for _ in range(80)]
    texts += [None, "", "new york city " * 40, "one two three four " * 30, "...", "one two three four " * 30]
    docs = table(spark, texts, ("en", None, "fr")).repartition(5)
    found = collocations.mine_collocations(docs, at_least=8, top=25, shards=shards).collect()
    assert {tuple(r) for r in found} == strongest_phrases([(r.lang, r.text) for r in docs.collect()], 8, 25)
    assert len(found) > 50


def test_scans_count_from_numbered_words_without_the_texts():
    rows = [("en", b"New york, new York", 0), ("fr", b"new york", 0), ("en", b"a b a", 1), ("en", b"", 1), ("fr", b"...", 1)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("lang", "text", "shard"), row)) for row in rows])
    chunks = {row["shard"]: row for found in collocations.numbered_texts([batch]) for row in found.to_pylist()}
    everything = np.full(1 << 24, 255, np.uint8)
    counts = {shard: {(r["lang"], r["phrase"]): r["n"] for found in collocations.phrase_counts(chunk, 3, everything, None)
                      for r in found.to_pylist()} for shard, chunk in chunks.items()}
    assert counts == {
        0: {("en", ""): 4, ("fr", ""): 2, ("en", "new"): 2, ("en", "york"): 2, ("fr", "new"): 1, ("fr", "york"): 1,
            ("en", "new york"): 2, ("fr", "new york"): 1},
        1: {("en", ""): 3, ("fr", ""): 0, ("en", "a"): 2, ("en", "b"): 1, ("en", "a b"): 1, ("en", "b a"): 1, ("en", "a b a"): 1}}
    assert not list(collocations.phrase_counts(chunks[0], 3, everything, everything))


def test_longer_phrases_are_counted_as_word_numbers():
    ids = np.array([5, 9, 5, 9, 7, 0, 5, 9, 0, 0], np.int32)
    everything, nothing = np.full(1 << 24, 255, np.uint8), np.zeros(1 << 24, np.uint8)

    def counts(now, before):
        rows = [r for found in collocations.number_counts(ids, 3, now, before) for r in found.to_pylist()]
        assert all((r["slot"] < 0) == (r["tail"] > 0) for r in rows)
        return {tuple(n for pair in (r["head"], r["tail"]) for n in (pair >> 32, pair & 0xFFFFFFFF) if n): r["n"] for r in rows}

    pairs, triples = {(5, 9): 3, (9, 5): 1, (9, 7): 1}, {(5, 9, 5): 1, (9, 5, 9): 1, (5, 9, 7): 1}
    assert counts(nothing, None) == pairs
    assert counts(everything, None) == pairs | triples
    assert counts(everything, nothing) == triples


def test_phrases_that_share_a_hash_are_counted_apart():
    ids, places = np.array([1, 2, 1, 2, 3], np.int32), np.ones(4, bool)
    at, n = collocations._distinct(ids, np.zeros(4, np.uint64), 2, places)
    totals = collections.Counter()
    for i, count in zip(at, n):
        totals[tuple(ids[i:i + 2].tolist())] += int(count)
    assert totals == {(1, 2): 2, (2, 1): 1, (2, 3): 1}


def test_a_text_is_read_in_slices_that_keep_every_word():
    text = b"One two,three\tfour. five " * 50
    slices = list(collocations.words_in(text, most=40))
    assert len(slices) > 10 and sum(slices, []) == next(collocations.words_in(text))


def test_common_lines_stay_in_the_last_document_only(spark):
    notice, menu = "Please accept our Cookies to continue", "Home | Products | About us | Contact"
    texts = [None, "", notice, f"First text.\n  {notice.upper()}\t\nEnd.", f"{menu}\n{menu}\nbody\n{menu}", f"{menu}\n{notice}",
             f"Über {menu}\nshort\nshort", f"ÜBER {menu}\nshort", f"{notice}\r\n\n{menu}\n{menu}\nshort\n", "short\n" * 3]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in line_dedup.remove_common_lines(docs.union(docs.where("doc_id = 4"))).collect()}
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\x0c\r").translate(LOWER)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        held = [holders[line.strip(" \t\n\x0b\x0c\r").translate(LOWER)] for line in lines]
        kept = [line for line, ids in zip(lines, held) if len(line.strip()) < 20 or len(ids) < 3 or max(ids) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found[8].text == texts[8] and found[5].text == ""


def every_run(words, min_words, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for end, equal in enumerate(same):
            if not equal:
                length = end - start + period
                if length >= max(min_words, min_periods * period) and not any(
                        period % r[2] == 0 and r[0] <= start and start + length <= r[0] + r[1] for r in found):
                    found.append((start, length, period))
                start = end + 1
    return sorted(found)


def test_runs_equal_a_search_over_every_period():
    draw = random.Random(5)
    for _ in range(600):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(45))]
        words += draw.choice([words[-3:] * 4, [], words[:5] * 5])
        for limits in ((6, 4), (4, 2)):
            assert list(map(tuple, periodic_runs.runs_of(np.array(words, np.int64), *limits))) == every_run(words, *limits)


def test_runs_of_documents(spark):
    texts = [None, " \n", "ha " * 30, "all prose and no runs at all in this text", "x y " * 3 + "x y z " * 5 + "z", "a b\tc\n" * 9 + "and A B C", "ha " * 30]
    texts += [" ".join(f"w{i % 997}" for i in range(50_000))]
    for row in periodic_runs.periodic_runs(table(spark, texts)).collect():
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words, 6, 4) if len(words) < 1000 else [(0, 50_000, 997)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("operator", [collocations.mine_collocations, line_dedup.remove_common_lines, periodic_runs.periodic_runs])
def test_empty_table(spark, operator):
    assert operator(table(spark, ["one"]).where("doc_id < 0")).count() == 0
