"""Corpus operators against brute force, round trips and held-out rows, on small invented texts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unitledger.llm import jaccard_join, passages
from unitledger.llm.jaccard_join import join_near_duplicates
from unitledger.llm.language import identify_language, learn_languages
from unitledger.llm.licenses import TEMPLATES, scan_licenses, train_licenses
from unitledger.llm.mixing import cycled_weights, mix_sources
from unitledger.llm.packing import pack_documents
from unitledger.llm.passages import cut_passages, shared_passages
from unitledger.llm.quality import learn_quality, score_quality
from unitledger.llm.simhash import fingerprint, near_fingerprints
from unitledger.llm.token_counts import GAIN, WORD_START, WordTrie, count_tokens, first_scores, learn_scores
from unitledger.llm.tokens import ChunkIds, default_vocabulary
from unitledger.llm.top_k import nearest_vectors

DOCS = "doc_id long, text string, lang string, source string, mix_size string"


def words(draw, count):
    return [draw.choice("abcdefg") + draw.choice("xyz") + str(draw.randrange(200)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, empty, NULL, very long and repeated rows."""
    draw = random.Random(3)
    base = [words(draw, 120) for _ in range(30)]
    passage = words(draw, 60)
    texts = [" ".join(b) for b in base] + [" ".join(base[0])] * 3
    texts += [" ".join([*base[1][:n], "changed", *base[1][n + 1 :]]) for n in (5, 60, 119)]
    texts += [" ".join([*words(draw, 40), *passage, *words(draw, 30)]) for _ in range(4)]
    texts += ["", None, " \n ", "one", "One", " ".join(words(draw, 30_000)), "Straße 12! <|endoftext|> don't ÉTÉ."]
    found = [(i, t, "en", ["a", "b", None][i % 3], "clash") for i, t in enumerate(texts)]
    return [*found, found[2], (None, "no id " + texts[5], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def runs(text, length=5):
    split = (text or "").lower().split()
    length = min(length, len(split))
    return {tuple(split[i : i + length]) for i in range(len(split) - length + 1)} if split else set()


def test_packing_round_trip(docs, nothing, rows):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    pieces = pack_documents(docs).toPandas()
    known = {r[0]: r[1] for r in rows if r[0] is not None and r[0] != 2}
    for doc_id, group in pieces[pieces.doc_id.isin(known)].groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in group.sort_values("start").ids])
        assert ids.tolist() == [*tokenizer.encode(known[doc_id] or "", add_special_tokens=False).ids, 2]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 4096
    assert len(pieces.drop_duplicates(["doc_id", "sequence_id", "offset"])) == len(pieces)
    assert pack_documents(nothing).count() == 0


def test_near_duplicates_equal_brute_force(docs, nothing, rows):
    found = {r.doc_id: (r.class_id, r.links) for r in join_near_duplicates(docs).collect() if r.doc_id is not None}
    sets = [runs(r[1]) for r in rows]
    links = [[j for j in range(len(rows)) if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    for i, row in enumerate(rows[:-1]):
        reached, waiting = {i}, [i]
        while waiting:
            more = [j for j in links[waiting.pop()] if j not in reached]
            reached.update(more)
            waiting += more
        assert found[row[0]] == (min(rows[j][0] for j in reached if rows[j][0] is not None), len(links[i])), row[0]
    assert join_near_duplicates(nothing).count() == 0


def repeated_words(texts):
    """(doc_id, word number) of all words in a run of 50 that a smaller doc_id holds too."""
    split = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    first = {}
    for doc_id in sorted(split):
        for i in range(len(split[doc_id]) - 49):
            first.setdefault(tuple(split[doc_id][i : i + 50]), doc_id)
    return {(d, w) for d in split for i in range(len(split[d]) - 49) if first[tuple(split[d][i : i + 50])] != d for w in range(i, i + 50)}


def test_shared_passages_are_cut_once(docs, nothing, rows):
    spans = shared_passages(docs)
    want = repeated_words({r[0]: r[1] for r in rows if r[0] is not None})
    assert {(r.doc_id, w) for r in spans.collect() for w in range(r.start, r.end)} == want
    left = {r.doc_id: r.text for r in cut_passages(docs, spans).collect()}
    assert left[0] == rows[0][1] and 30 not in left and left[41] is None
    assert shared_passages(nothing).count() == 0


def test_pairs_among_many_texts_with_a_common_phrase(spark, monkeypatch):
    """All texts share 44 words; only those with equal words beside them share a passage."""
    monkeypatch.setattr(passages, "GROUP", 10)
    draw = random.Random(5)
    phrase = words(draw, 44)
    sides = [words(draw, 20) for _ in range(150)]
    texts = {}
    for doc_id in range(400):
        before, after = draw.choice(sides), draw.choice(sides)
        texts[doc_id] = " ".join([*words(draw, 10), *before[draw.randrange(20) :], *phrase, *after[: draw.randrange(20)], *words(draw, 10)])
        if doc_id % 9 == 0:
            texts[doc_id] = " ".join([*before[:3], *phrase, *after[:3]])
    found = shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    want = repeated_words(texts)
    assert want and {(r.doc_id, w) for r in found.collect() for w in range(r.start, r.end)} == want


def test_passages_with_stretches_of_one_word(spark, monkeypatch):
    """Repeated words of any length, alone or beside other text, are found whole."""
    monkeypatch.setattr(passages, "GROUP", 10)
    draw = random.Random(8)
    parts = [words(draw, 30) for _ in range(6)]
    texts = {i: " ".join(w for _ in range(5) for w in [*draw.choice(parts)[: draw.randrange(31)], *[draw.choice("uvw")] * draw.randrange(140)]) for i in range(150)}
    texts |= {200 + i: " ".join(w for w in "klmnopqr" for _ in range(290)) for i in range(2)}
    found = shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    want = repeated_words(texts)
    assert sum(d == 201 for d, _ in want) == 2320
    assert {(r.doc_id, w) for r in found.collect() for w in range(r.start, r.end)} == want


def test_mix_meets_targets_and_repeats_itself(docs, nothing):
    mixed = mix_sources(docs, cycled_weights(docs, (3.0, 1.0, 2.0))).cache()
    taken = mixed.groupBy("source").agg(F.sum(F.col("mix_copies") * F.col("mix_size")).alias("taken"), F.first("mix_target").alias("target"), F.max("mix_size").alias("longest"))
    assert all(abs(r.taken - r.target) <= r.longest for r in taken.collect())
    assert mixed.agg(F.max("mix_copies")).first()[0] <= 2 and mixed.count() == docs.count()
    again = mix_sources(docs, cycled_weights(docs, (3.0, 1.0, 2.0)))
    assert mixed.select("doc_id", "mix_copies").exceptAll(again.select("doc_id", "mix_copies")).count() == 0
    assert mix_sources(nothing, cycled_weights(nothing, (1.0,))).count() == 0


def test_languages_of_unseen_texts(spark, nothing):
    # Invented text in two invented languages.
    draw = random.Random(1)
    speak = {"aa": ["lo", "mi", "ra", "te"], "bb": ["sch", "ung", "keit", "zu"]}
    made = [(i, " ".join("".join(draw.choices(speak[x], k=3)) for _ in range(40)), x, None, None) for i in range(40) for x in speak]
    profiles = learn_languages(spark.createDataFrame(made[:60], DOCS))
    test = spark.createDataFrame([*made[60:], (99, None, "und", None, None), (98, "12 !", "und", None, None)], DOCS)
    found = test.select("lang", identify_language(F.col("text"), profiles).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)
    assert learn_languages(nothing).languages == []


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 24)).round(1)
    vectors[7] = vectors[9]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 12), (902, [float("nan")] * 24), (903, [1.0])]
    found = nearest_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, scale=64.0)
    whole = np.floor(vectors * 64)
    for query, group in found.toPandas().groupby("query_id"):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert group.sort_values("rank").vec_id.tolist() == order
    assert found.select("query_id").distinct().count() == 15


def test_fingerprints_find_near_texts(docs):
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).cache()
    values = [r[0] for r in prints.select("fingerprint").distinct().collect()]
    want = {tuple(sorted((a, b))) for a in values for b in values if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 15}
    assert {(r.left, r.right) for r in near_fingerprints(prints, 15).collect()} == want


def test_trie_counts_equal_plain_segmentation(docs, nothing):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "bab": -4.0, "aba": -5.5}
    trie = WordTrie(scores)

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(scores[word[:n]] + best(word[n:])[0], -1 + -best(word[n:])[1]) for n in range(1, len(word) + 1) if word[:n] in scores]
        score, tokens = max(ways)
        return score, -tokens

    draw = random.Random(4)
    for word in {"".join(draw.choices("ab", k=draw.randrange(9))) for _ in range(200)}:
        assert trie.count(WORD_START + word) == best(WORD_START + word)[1]
    counted = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert counted[40].tokens == 0 and counted[41].words == 0 and count_tokens(nothing).count() == 0


def test_piece_scores_follow_the_texts(spark):
    """Scores are those of the pieces that the words are cut into, and differ with the texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    made = {"harbour lights": 300, "harbours": 50, "unlit harbour": 7, "梦 ң": 2}
    scores = learn_scores(spark.createDataFrame([(text,) for text, times in made.items() for _ in range(times)] + [(None,)], "text string"), vocabulary)
    assert scores.keys() == first_scores(vocabulary).keys() and abs(sum(map(math.exp, scores.values())) - 1) < 1e-9
    trie, counts = WordTrie(scores), Counter()
    for text, times in made.items():
        for word in text.split():
            pieces = list(trie.pieces(WORD_START + word))
            assert "".join(reversed(pieces)) == WORD_START + word and len(pieces) == trie.count(WORD_START + word)
            for piece in pieces:
                counts[piece] += times
    total = sum(counts.values()) + len(scores)
    again = {piece: math.log((counts[piece] + 1) / total) for piece in scores}
    now, then = (sum((counts[p] + 1) * s[p] for p in scores) for s in (again, scores))
    assert now - then <= -GAIN * now and max(scores, key=scores.get) in counts


def test_links_in_crowded_buckets(spark, monkeypatch):
    """Pairs near the threshold amid texts that share half their words, so that each bucket is split many times."""
    monkeypatch.setattr(jaccard_join, "BUCKET", 20)
    draw = random.Random(9)
    common = words(draw, 200)
    made = []
    for _ in range(300):
        both = words(draw, 60)
        made += [" ".join([*common, *both, *words(draw, 26)]) for _ in range(2)]
    linked = {i for i in range(0, 600, 2) if len(runs(made[i]) & runs(made[i + 1])) >= 0.8 * len(runs(made[i]) | runs(made[i + 1]))}
    found = jaccard_join.join_near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    pairs = {r.class_id for r in found if r.class_id != r.doc_id}
    assert len(linked) > 250 and pairs <= linked and len(pairs) >= 0.9 * len(linked)


def test_license_notices(spark):
    made = [(1, "text\nReleased under the MIT License."), (2, "we sing under a license to be free"), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    found = scan_licenses(spark.createDataFrame(made, "doc_id long, text string"), train_licenses()).collect()
    assert {(r.doc_id, r.paragraph, r.license) for r in found} == {(1, 1, "MIT"), (4, 0, "CC-BY-NC-4.0")}


def test_license_notices_over_several_lines(spark):
    """Usual file headers, wrapped as they are in source files."""
    headers = {
        "BSD": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License.",
        "GPL-2.0": " * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License\n * as published by the Free Software Foundation; either version 2\n * of the License, or (at your option) any later version.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    }
    made = [(name, f"We tell a story first.\n{text}\nThe story goes on.\n\nAll rights reserved.") for name, text in headers.items()]
    parted = headers["BSD"].replace("\n", "\n\n")
    found = scan_licenses(spark.createDataFrame([*made, ("parted", parted)], "doc_id string, text string"), train_licenses()).collect()
    want = {(name, 1, name) for name in headers} | {(name, text.count("\n"), "proprietary") for name, text in made}
    assert {(r.doc_id, r.paragraph, r.license) for r in found} == want and len(found) == len(want)


def test_license_versions():
    """Notices of a version or variant without a family are not given to a similar one."""
    named = {
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": [],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Released under the Mozilla Public License v. 2.0": ["MPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: GPL-1.0": [],
        "SPDX-License-Identifier: BSD-4-Clause": [],
        "": [],
    }
    header = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    two = "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce it.\n"
    third = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    named |= {header + two: ["BSD"], header + two + "\n" + third: ["BSD", "BSD-3-Clause"]}
    named |= {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    model = train_licenses()
    assert {text: [notice[1] for notice in model.notices(text)] for text in named} == named


def test_quality_of_unseen_texts(spark):
    # Invented text; the bad half is made to look like shouting.
    draw = random.Random(6)
    made = [(i, " ".join(words(draw, 150)).upper() + "!!!" if i % 2 else " ".join(words(draw, 150)), i % 2) for i in range(120)]
    rows = spark.createDataFrame([*made, (500, None, None)], "doc_id long, text string, label int")
    model = learn_quality(rows.where("doc_id < 80").drop("label"), rows.where("doc_id < 80").drop("text"))
    scored = rows.where("doc_id >= 80").select("label", score_quality(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.label is None or (r.score > 0.5) == bool(r.label)) for r in scored)


def test_pipeline_stages_keep_columns(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert kept.columns == docs.columns and kept.count() > 0
        docs = kept


def test_words_of_a_large_vocabulary_are_tokenized_once():
    """Invented words, more than a short text has, stay known when they come again."""
    ids = ChunkIds(default_vocabulary())
    text = " ".join(f"word{i}" for i in range(150_000))
    first = ids.of_text(text)
    ids._tokenize = None  # a word that is not known any more would need it
    assert ids.of_text(text) == first
