"""The document operators on small rows that the tests make up, against plain Python."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tellerflow.llm import benchmarks, copies, languages, licenses, likelihood, lines, mixing, overlap, pieces, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "xy", "za")]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies but for spaces, repeated rows, nulls, and a long text."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    base = [text(60) for _ in range(6)]
    rows = [(i, t, "aa", f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(10 + i, t.replace(" ", "\n", 3) + " ", "aa", "s0") for i, t in enumerate(base[:3])]
    rows += [(20 + i, f"{t} {text(4)}", None, "s1") for i, t in enumerate(base)]
    rows += [(30, None, None, None), (31, "", "bb", None), (None, text(3), "bb", "s2"), (32, text(3000), "bb", "s2")]
    rows += [rows[0], rows[0]]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def test_exact_copies(docs):
    rows = copies.mark_copies(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", r.text or ""), []).append(r)
    assert len(rows) == docs.count()
    for group in groups.values():
        best = min(group, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        assert {(r.keep_id, r.group_size) for r in group} == {(best.doc_id, len(group))}
        assert sum(r.kept for r in group) == 1


def test_groups_match_all_pairs(docs):
    def runs(text):
        w = words_of(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = overlap.group_similar(docs).collect()
    assert len(rows) == docs.count()
    sets, root = [runs(r.text) for r in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    for i, r in enumerate(rows):
        ids = [x.doc_id for x, k in zip(rows, root, strict=True) if k == root[i] and x.doc_id is not None]
        assert (r.n_shingles, r.component_id) == (len(sets[i]), min(ids, default=None))
    assert overlap.drop_similar(docs).where("doc_id < 30").count() == 6


def edited_copies(count, most, seed, shared=0):
    """Copies of one made-up text of 100 words, which comes first, with up to ``most`` words replaced in each.

    The new words are each copy's own, but for some of ``shared`` ones.
    """
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for i in range(1, count):
        places = set(rng.sample(range(5, 95), rng.randint(1, most)))
        texts.append(" ".join(f"new{rng.choice([i, i % shared]) if shared else i}" if k in places else w for k, w in enumerate(base)))
    return texts


def test_crowded_columns_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(overlap, "CROWD", 2)
    texts = edited_copies(90, 6, 1, 5)[1:] + [" ".join(t.split()[:k]) for k, t in zip(range(60, 100), edited_copies(41, 4, 2, 5)[1:], strict=True)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = overlap.group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert 1 < len(set(root)) < len(root)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == root


def test_unlinked_copies_of_one_text_make_few_pairs(spark, monkeypatch):
    pairs, written = [], overlap.written

    def counted(df, label):
        out = written(df, label)
        if label in ("overlap-stars", "overlap-rest"):
            pairs.append(out.count())
        return out

    monkeypatch.setattr(overlap, "written", counted)
    docs = spark.createDataFrame(list(enumerate(edited_copies(900, 5, 3))), "doc_id long, text string").repartition(3)
    overlap.group_similar(docs)
    assert sum(pairs) < 20 * 900


def test_shingle_levels_take_little_memory_in_the_driver(spark):
    texts = [f"{i} one two three four five {i % 7} six" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    tracemalloc.start()
    levels = overlap.frequency_levels(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * overlap.COUNTERS
    counters = overlap.shingles_of(pa.array(texts)).hashes & np.uint64(overlap.COUNTERS - 1)
    counts = np.bincount(counters.astype(np.int64), minlength=overlap.COUNTERS)
    assert levels[counts == 0].max() < levels[counts == 1].min() < levels[counts.argmax()]
    assert (np.diff(levels[np.argsort(counts)].astype(int)) >= 0).all()


def test_mix_spends_each_budget(docs):
    rows = mixing.mix_sources(docs, mixing.rotating_weights(docs)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == math.floor(own[0].target)
        assert own[0].source_size == sum(len(words_of(r.text)) for r in own) and own[0].target <= 3 * own[0].source_size
    mixed = mixing.mixed_documents(docs, mixing.rotating_weights(docs)).collect()
    assert sum(len(words_of(r.text)) for r in mixed) == sum(r.taken for r in rows)


def test_lines_are_judged_within_a_site(spark):
    rows = [(i, f"home\nline {i}\nhome ", "a") for i in range(10)] + [(10 + i, f"home\nline {i}" if i == 0 else None, "b") for i in range(10)]
    out = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string"), max_ratio=0.5).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"line {i}" if i < 10 else t for i, t, _ in rows}


def test_copied_documents_keep_their_text(spark, tmp_path):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choices(WORDS, k=8))
    copied = [line() for _ in range(20)]
    near = [[line() if rng.random() < 0.08 else x for x in copied] for _ in range(60)]
    texts = ["\n".join(x) for x in [copied] * 40 + near] + ["\n".join(["menu and search", *(line() for _ in range(4))]) for _ in range(100)]
    rows = [(i, t, "aa", "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r.text for r in lines.drop_boilerplate(docs).collect()}
    assert out == {i: t.replace("menu and search\n", "") for i, t in enumerate(texts)}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 0").collect()
    assert kept and all(texts[0].startswith(r.text) and r.text for r in kept)


def test_license_places(spark):
    texts = ["MIT License; mit\nlicense", "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: GPL-3.0-only",
             "General Public Licenses", "", None]
    out = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out] == [
        (4, 2, 0, 2, "mit", "mit"), (8, 1, 3, 3, "apache", "apache,apache-2.0"), (7, 0, None, None, "", "gpl-3.0"),
        (3, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]


def examples(pattern):
    """Texts that a signature matches: every choice of its groups, with and without what is optional."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        options = group[1].split("|") + [""] * bool(group[2])
        return {x for o in options for x in examples(pattern[:group.start()] + o + pattern[group.end():])}
    plain = pattern.replace("[sc]", "s").replace("\\w*", "").replace("\\w+", "work")
    return {re.sub(r"(.)\?", "", plain), plain.replace("?", "")}


def test_license_keywords_pass_whatever_matches(spark):
    pattern = re.compile(licenses.keywords())
    for body in [*licenses.NAMES.values(), *(n[1] for n in licenses.NOTICES)]:
        assert [x for x in examples(body) if re.fullmatch(body, x) and not pattern.search(f"so {x}.")] == []
    texts = {"Distributed under GPL v3.": "gpl-3.0", "Released under BSD 3-Clause.": "bsd-3-clause", "available under Apache 2.0": "apache-2.0"}
    out = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.labels for r in out} == texts


def test_license_lists_of_any_length_and_phrases_of_callers(spark):
    texts = ["Licensed under " + "MIT or " * 100_000 + "Apache-2.0.", "A text in the Public Domain.", "the domain of the public"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = licenses.scan_licenses(docs, phrases={"public domain": "pd"}).orderBy("doc_id").collect()
    assert [(r.n_base, r.labels) for r in out] == [(0, "apache-2.0,mit"), (1, "pd"), (0, "")]


def test_each_named_license_gets_its_label(spark):
    texts = {"SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit", "Licensed under MIT or Apache-2.0": "apache-2.0,mit",
             "see Mozilla Public License 2.0": "mpl-2.0", "Eclipse Public License 2.0": "epl-2.0", "released under GPLv3": "gpl-3.0",
             "Under the BSD license, distributed under the terms of the ISC license": "bsd,isc", "Apache 2.0 is a web server": ""}
    out = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.labels for r in out} == texts
    assert [r.statements for r in out if "SPDX" in r.text] == [["spdx license identifier apache 2 0 or mit"]]


def test_piece_counts_match_longest_match():
    rng = random.Random(2)
    for _ in range(200):
        vocabulary = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(8)}
        counter = pieces.PieceCounter(vocabulary)
        for _ in range(20):
            word = "".join(rng.choices("ab", k=rng.randint(0, 8)))
            rest, want = pieces.MARK + word, 0
            while rest and want >= 0:
                size = max((len(p) for p in vocabulary if rest.startswith(p)), default=0)
                rest, want = rest[size:], want + 1 if size else -1
            assert counter[word] == want


def test_languages_of_mixed_text(spark):
    rows = [(i, " ".join(random.Random(i).choices(w, k=40)), lang) for i in range(20)
            for lang, w in (("xx", ["the", "thing", "with"]), ("ru", ["это", "есть", "для"]))]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    tests = [("the thing with " * 5 + "это есть для " * 3,), ("123 !",), (None,)]
    out = [r.language for r in languages.identify_languages(spark.createDataFrame(tests, "text string").coalesce(1), model).collect()]
    assert [(s.first_word, s.n_words, s.lang) for s in out[0].spans] == [(0, 15, "xx"), (15, 9, "ru")]
    assert [x.lang for x in out] == ["xx", "und", "und"]


def test_marks_need_a_letter(spark):
    texts = ["\u0301\u0302 1 \u0301", "\u0301Cafe\u0301 \u0301\u0302, e\u0301te\u0301", " a-b ", "12", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(languages.letters_of("text")).collect()
    assert [r[0] for r in rows] == ["", "cafe\u0301 e\u0301te\u0301", "a b", "", ""]


def test_a_hundred_languages(spark):
    words = {f"l{i:02}": ["".join(random.Random(f"{i}{k}").choices("abcdefghijklmnopqrstuvwxyz", k=6)) for k in range(5)] for i in range(100)}
    docs = spark.createDataFrame([(" ".join(w * 4), lang) for lang, w in words.items()], "text string, lang string")
    out = languages.identify_languages(docs, languages.learn_languages(docs)).collect()
    assert all(r.language.lang == r.lang for r in out)


def test_texts_in_several_languages_stay(spark):
    own = {"xx": ["the", "thing", "with"], "yy": ["omu", "puolu", "kaikka"], "ru": ["это", "есть", "для"]}
    rows = [(100 * k + i, " ".join(random.Random(i).choices(w, k=40)), lang) for i in range(20) for k, (lang, w) in enumerate(own.items())]
    mixed = "the thing with " * 10 + "omu puolu kaikka " * 7 + "это есть для " * 8
    rows += [(1000, mixed, None), (1001, "qzj vkqx jjwz xqv " * 9, None), (1002, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} - {1001, 1002}


def test_likelihood_base_is_exact_and_states_add_up(docs):
    out = likelihood.score_likelihood(docs, likelihood.learn_likelihood(docs)).collect()
    texts = [r.text for r in docs.collect()]
    counts = Counter(w for t in texts for w in [*words_of(t), None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = sorted(sum(math.log10((counts[w] + 0.1) / total) for w in [*words_of(t), None]) for t in texts)
    assert np.allclose(sorted(r.base_score for r in out), want)
    assert all(r.score <= 0 and r.n_known == r.n_tokens for r in out)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(9)
    item = rng.choices(WORDS, k=30)
    changed = [*item[:7], "other", *item[8:20], *item[21:]]
    filler = " ".join(["plain"] * 50)
    rows = [(1, f"{filler} {' '.join(item).upper()}, {filler}"), (2, f"{filler} {' '.join(changed)}"), (3, filler), (4, None)]
    out = benchmarks.find_items(spark.createDataFrame(rows, "doc_id int, text string"),
                                spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string"))
    found = out.select("doc_id", F.inline("found_items")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_edits) for r in found) == [(1, 7, 0), (2, 7, 2)]


def fewest_edits(item, text):
    """Word edits between the item and the part of the text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_every_item_within_the_edits_is_found(spark):
    rng = random.Random(6)
    items = [rng.choices(WORDS, k=n) for n in range(1, 41)]
    texts = []
    for item in items * 5:
        passage = list(item)
        for _ in range(rng.randint(0, len(item) // 5 + 1)):
            place = rng.randrange(len(passage) + 1)
            passage[place:place + rng.randint(0, 1)] = rng.choice([[], ["other"]])
        texts.append(rng.choices(WORDS, k=rng.randint(0, 9)) + passage + rng.choices(WORDS, k=rng.randint(0, 9)))
    out = benchmarks.find_items(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string"),
                                spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string"))
    found = {(r.doc_id, r.item_id): r.n_edits for r in out.select("doc_id", F.inline("found_items")).collect()}
    edits = {(d, i): fewest_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {(d, i): n for (d, i), n in edits.items() if 5 * n <= len(items[i])}


def test_item_without_its_first_word_opens_a_text(spark):
    item = random.Random(8).choices(WORDS, k=20)
    out = benchmarks.find_items(spark.createDataFrame([(" ".join([*item[1:], "and", "more"]),)], "text string"),
                                spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert [(x.item_id, x.n_edits) for x in out.first().found_items] == [(1, 1)]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)  # made-up insults stand for toxic words
    rows = [(i, " ".join(rng.choices(WORDS, k=30) + (["grrbad"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    out = toxicity.score_toxicity(df.where("doc_id >= 400"), toxicity.learn_toxicity(df.where("doc_id < 400"))).collect()
    assert sum((r.toxicity > 0.5) == r.toxic for r in out) >= 0.98 * len(out)


def test_one_task_fits_but_does_not_read(spark, capsys):
    rows = spark.range(40).selectExpr("id as doc_id", "concat('word ', id) as text", "cast(id % 2 as int) as toxic")
    toxicity.learn_toxicity(rows.repartition(4)).explain()
    assert "Coalesce" not in capsys.readouterr().out


def test_empty_tables(docs):
    none = docs.limit(0)
    frames = [copies.mark_copies(none), overlap.group_similar(none), lines.drop_boilerplate(none), licenses.scan_licenses(none),
              mixing.mix_sources(none, mixing.rotating_weights(none)), pieces.count_pieces(none, ["a"]),
              languages.identify_languages(none, languages.learn_languages(none)),
              likelihood.score_likelihood(none, likelihood.learn_likelihood(none)),
              toxicity.score_toxicity(none, toxicity.learn_toxicity(none.withColumn("toxic", F.lit(1)))), benchmarks.find_items(none, none.withColumnRenamed("doc_id", "item_id"))]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_labelling_takes_little_memory_for_each_letter():
    langs, rng = [f"l{i}" for i in range(8)], np.random.default_rng(2)
    grams = np.vstack([rng.normal(-9, 2, (languages.GRAMS, 8)), np.zeros((1, 8))]).astype(np.float32)
    model = languages.Model(langs, grams, np.zeros((len(languages.SCRIPT_NAMES), 8), np.float32), np.full(8, -12.0), np.full(8, 3.0))
    texts = pa.array(["letters " * 500] * 500)
    tracemalloc.start()
    languages._label(texts, model, languages.SWITCH_PENALTY)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 38 * texts.nbytes
