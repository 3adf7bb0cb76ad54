"""Corpus operators against brute force, on small rows made up for the test."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsegrid.llm import byte_pairs, language_model, lines, near_copies, packing, quality, surrogates
from pulsegrid.llm.encoding import encoding_of, tokenizer_path

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
LONG = " ".join(WORDS[i * i % 11] + str(i // 7) for i in range(3000))
#: Made-up texts: null, empty, blank, odd white space, repeats, ties, copies and a long one.
TEXTS = [None, "", "  \n ", " lead  and \n\n double \t end ", "a", "one two three", "One TWO three", LONG, LONG,
         LONG + " tail", " ".join(WORDS), " ".join(WORDS[:11] + ["end"]), "Menu\nHome\nown line", "Menu\nother\nHome",
         "Menu\n\nMenu\nlast", "x " * 40, "It's <|endoftext|> 12'll  　 é😀", "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 5 else i, t, f"site{i % 4}" if i != 13 else None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, source string, length int").cache()


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path("byte_bpe_50k.json")


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_encoding_round_trip(docs, vocabulary):
    encoding = encoding_of(vocabulary)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, vocabulary), vocabulary).collect()
    want = Counter((i, np.asarray(encoding.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in pairs(docs))
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_packs_hold_every_id_once(docs, vocabulary):
    encoding = encoding_of(vocabulary)
    rows = packing.pack_pieces(packing.token_pieces(docs, vocabulary, 64), 64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 64
    ids = defaultdict(dict)
    for r in rows:
        ids[r.doc_id][r.start] = bytes(r.ids)
    for i, text in [(7, LONG), (3, TEXTS[3]), (1, "")]:
        assert b"".join(ids[i][s] for s in sorted(ids[i])) == np.asarray([*encoding.encode_ordinary(text), 1], "<u4").tobytes()


def test_plan_fills_packs():
    plan = packing.plan_packs({5: 3, 3: 4, 2: 2, 8: 1}, 8)
    assert len(plan) and {row[0] for row in plan.tolist()} == {8, 5, 3, 2}
    assert packing.plan_packs({}, 8).shape == (0, 4)


def test_near_copies_match_all_pairs(docs):
    rows = pairs(docs)
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g] if s else i) for (i, _), s, g in zip(rows, sets, group))
    got = near_copies.near_copy_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_scores_match_word_frequencies(docs):
    marked = docs.selectExpr("*", "coalesce(doc_id % 3 != 0, true) AS training")
    learned = Counter()
    for r in marked.collect():
        if r.training:
            learned.update([*(r.text or "").encode().lower().split(), None])
    size, kinds = sum(learned.values()), len(learned)
    texts = dict(pairs(docs))
    for r in language_model.score_texts(marked, "training").collect():
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(learned[t] > 0 for t in tokens), size)
        assert math.isclose(r.base_score, sum(math.log10((learned[t] + 1) / (size + kinds + 1)) for t in tokens), abs_tol=1e-6)
        assert r.base_score - 0.61 < r.score <= 0


def test_scores_match_exact_pair_counts(docs):
    marked = docs.selectExpr("*", "coalesce(doc_id % 3 != 0, true) AS training")
    words, pairs_seen = Counter(), Counter()
    for r in marked.collect():
        tokens = [None, *(r.text or "").encode().lower().split(), None]
        if r.training:
            words.update(tokens[1:])
            pairs_seen.update(zip(tokens, tokens[1:]))
    size, kinds, texts = sum(words.values()), len(words), dict(pairs(docs))
    for r in language_model.score_texts(marked, "training", false_rate=1e-9).collect():
        tokens = [None, *(texts[r.doc_id] or "").encode().lower().split(), None]
        run, totals = 0, [0.0] * len(language_model.HABITS)
        for before, token in zip(tokens, tokens[1:]):
            count = pairs_seen[before, token]
            seen = 2 ** (count.bit_length() - 1) if count else 0
            pair, word = min(seen / max(words[before], 1), 1), (words[token] + 1) / (size + kinds + 1)
            for n, habit in enumerate(language_model.HABITS):
                totals[n] += math.log10(habit[run] * pair + (1 - habit[run]) * word)
            run = min(run + 1, 3) if seen else 0
        want = max(totals) + math.log10(sum(10 ** (t - max(totals)) for t in totals) / len(totals))
        assert math.isclose(r.score, want, rel_tol=1e-5)


def test_pair_filter_keeps_levels_and_its_false_rate():
    keys = language_model.mix(np.arange(100_000, dtype=np.uint64))
    for n in (100, 50_000):
        counts = np.arange(n) % 9
        held = language_model.count_filter(np.r_[keys[:n], keys[:n]], np.r_[counts, counts])
        want = np.where(counts > 0, 1 + np.log2(np.maximum(2 * counts, 1)).astype(int), 0)
        got = language_model.pair_levels(keys[:n], *held)
        assert (got >= want).all() and np.mean(got > want) < 0.05
        assert 0 < np.mean(language_model.pair_levels(keys[n:], *held) > 0) < 0.03
    none = language_model.count_filter(keys[:5], np.zeros(5, np.uint32))
    assert not language_model.pair_levels(keys[:5], *none).any()


def test_quality_measures(docs):
    got = {(r.doc_id, r.n_words): r for r in quality.judge(docs).collect()}
    for i, text in pairs(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        covered = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        row = got[i, len(words)]
        assert (row.word_chars, row.n_repeat_words) == (sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.keep_good(docs).count() == sum(r.kept for r in quality.judge(docs).collect())


def test_shared_lines_stay_once(docs):
    kept = {(r.doc_id, r.removed_lines): r.text for r in lines.drop_boilerplate(docs, min_sites=2).collect()}
    assert kept[12, 0] == "Menu\nHome\nown line"
    assert kept[14, 2] == "\nlast"
    assert kept[0, 0] is None


def test_documents_of_shared_lines_alone_are_left_out(spark):
    rows = [(i, "Menu\n\nHome", f"site{i}", 10) for i in range(6)] + [(6, "Menu\nown", "site6", 8), (7, "", "site7", 0), (8, None, "site8", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_boilerplate(spark, docs, "").collect()}
    assert got == {0: "Menu\n\nHome", 6: "own", 7: "", 8: None}


def test_surrogates_keep_format_and_identity(spark):
    # All names and numbers are made up for the test.
    rows = [(1, "Ann.Lee@Example.com, ann.lee@example.com and bob@example.com"), (2, "Mrs. Jane Doe met Mr. Doe"),
            (3, "card 4111 1111 1111 1111, not 4111111111111112"), (4, None), (4, ""), (None, "at 10.0.0.1. or 1.2.3")]
    got = {(r.doc_id, r.n_replaced): r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first, second, third = re.findall(r"\S+@\S+\.com", got[1, 3])
    assert first.lower() == second and third != second and "ann.lee" not in got[1, 3].lower()
    jane, doe = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. \w+", got[2, 2]).groups()
    assert jane.endswith("na") and got[2, 2].endswith(doe) and doe != "Doe"
    assert got[3, 1].endswith("not 4111111111111112") and re.match(r"card 4\d{3} \d{4} \d{4} \d{4},", got[3, 1])
    assert got[4, 0] in (None, "") and got[None, 1].endswith(". or 1.2.3")


def test_surrogates_with_repeated_rows_and_clashing_columns(spark):
    # The address is made up for the test.
    rows = [("öäü.é7@mail.example.com!", 5, "x", 9)] * 2 + [("plain", 6, "y", 9)]
    got = surrogates.replace_personal_data(spark.createDataFrame(
        rows, "text string, row int, found string, n_replaced int"), "key").collect()
    assert sorted((r.row, r.found, r.n_replaced) for r in got) == [(5, "x", 1), (5, "x", 1), (6, "y", 0)]
    changed = {r.text for r in got if r.row == 5}
    assert len(changed) == 1 and re.fullmatch(r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com!", changed.pop())


def test_surrogates_of_upper_case_tokens(spark):
    # The token is made up for the test.
    token = "9233A8EC" * 5
    rows = [(1, f'TOKEN = "{token}"'), (2, f'TOKEN = "{token.lower()}"')]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{40}"', got[1]) and token not in got[1]
    assert got[2][9:] == got[1][9:].lower()


def test_surnames_do_not_run_out(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_SYLLABLES", {"latin": ["ba", "de"]})
    names = spark.range(40).selectExpr("'surname_latin' AS kind", "concat('name', id) AS value")
    got = surrogates.distinct_surrogates(names, "key").collect()
    assert len({r.value for r in got}) == len({r.surrogate for r in got}) == 40


def test_short_addresses_do_not_run_out(spark):
    # The addresses are made up for the test; only a hundred have this form.
    values = spark.range(100).selectExpr("'email' AS kind", "concat(id div 10, '@', id % 10, '.com') AS value")
    got = surrogates.distinct_surrogates(values, "key").collect()
    assert len({r.surrogate for r in got}) == 100 and not {r.surrogate for r in got} & {r.value for r in got}
    docs = spark.createDataFrame([(n, f"to {n // 10}@{n % 10}.com.") for n in range(100)], "doc_id long, text string")
    texts = {r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(texts) == 100 and all(re.fullmatch(r"to [a-z]*\d@\d\.com\.", t) for t in texts)


def test_columns_with_the_names_of_working_columns(spark, docs):
    names = ["_text", "_words", "words", "_row", "row", "drop", "_drop", "_line", "removed_lines"]
    wide = docs.select("doc_id", "text", "source", *(F.lit(n).alias(n) for n in names))
    good = quality.keep_good(wide)
    assert good.columns == wide.columns and {tuple(r)[3:] for r in good.collect()} <= {tuple(names)}
    assert good.count() == quality.keep_good(docs).count()
    left = lines.drop_boilerplate(wide, min_sites=2)
    assert left.columns == wide.columns and {tuple(r)[3:-1] for r in left.collect()} == {tuple(names[:-1])}
    one = near_copies.one_of_each_group(wide)
    assert one.columns == wide.columns and {tuple(r)[3:] for r in one.collect()} == {tuple(names)}


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    assert near_copies.near_copy_groups(none).isEmpty()
    assert lines.drop_boilerplate(none).isEmpty()
    assert surrogates.replace_personal_data(none, "key").isEmpty()
    assert quality.judge(none).isEmpty()
    assert packing.pack_pieces(packing.token_pieces(none, vocabulary)).isEmpty()
    assert byte_pairs.encode_documents(none, vocabulary).isEmpty()
    assert language_model.score_texts(none.selectExpr("*", "true AS training"), "training").isEmpty()
