"""Text operators against plain versions of the same rules, on small rows made up for the test."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import digest, language, licences, mixing, nearest, packing, pii, quality, scoring, simhash
from ledgerlens.llm.tables import id_remainder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["alpha", "beta", "gamma", "delta", "The", "the", "of", "x", "émile", "naïve", "42"]


def rows_of(texts, sources=("a", "b", None)):
    return [(i, t, ("en", "fr", None)[i % 3], sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, nulls, empty and blank ones, and a long one."""
    rng = np.random.default_rng(5)
    some = [" ".join(rng.choice(WORDS, int(rng.integers(1, 60)))) for _ in range(60)]
    return [*some, *some[:20], None, "", " \t\n", "word " * 5000, *[some[3]] * 15, some[0] + " beta", "42"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


# --- personal data ---

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return 12 <= len(digits) <= 19 and total % 10 == 0


def spans_by_pattern(text):
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if luhn(m[0])]
    return sorted(found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15])


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="aB1 02.5@-+()_%é\n", max_size=60))
def test_plain_spans_follow_the_patterns(text):
    assert sorted(pii.plain_spans(text)) == spans_by_pattern(text)


@pytest.mark.parametrize("text, kind, shown", [
    # Invented identifiers in disguise.
    ("mail john dot smith at example dot com now", "email", "john dot smith at example dot com"),
    ("bob [at] example (dot) org.", "email", "bob [at] example (dot) org"),
    ("jane@example[dot]com", "email", "jane@example[dot]com"),
    ("jane@example (dot) com", "email", "jane@example (dot) com"),
    ("jane at example(dot)com", "email", "jane at example(dot)com"),
    ("jane [ at ] example.com", "email", "jane [ at ] example.com"),
    ("see us＠example．com!", "email", "us＠example．com"),
    ("ask jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("jo​hn@exam​ple.com", "email", "jo​hn@exam​ple.com"),
    ("call plus four nine one seven two three four five six seven.", "phone", "plus four nine one seven two three four five six seven"),
    ("call +4９ 172 345 6789 now", "phone", "+4９ 172 345 6789"),
    ("at one nine two dot one six eight dot one dot one ok", "ip", "one nine two dot one six eight dot one dot one"),
    ("host 192[.]168[.]1[.]1", "ip", "192[.]168[.]1[.]1"),
    ("pay four one one one 1111 1111 1111", "card", "four one one one 1111 1111 1111"),
    ("pay 4lll 1111 1l11 111l", "card", "4lll 1111 1l11 111l"),
    ("host l92.l68.O.l0 up", "ip", "l92.l68.O.l0"),
    ("call +1 four one five five five five oh one two three", "phone", "+1 four one five five five five oh one two three"),
    ("Call +1 415 555 two six 71", "phone", "+1 415 555 two six 71"),
    ("Call +1 415 555 267 one", "phone", "+1 415 555 267 one"),
    ("Call +1 415 555 2671 one of us", "phone", "+1 415 555 2671"),
    ("10 dot zero dot zero dot 1", "ip", "10 dot zero dot zero dot 1"),
    ("10 dot 0 dot 0 dot one", "ip", "10 dot 0 dot 0 dot one"),
    ("jane underscore doe at example dot co dot uk", "email", "jane underscore doe at example dot co dot uk"),
    ("jane.doe at example.com wrote", "email", "jane.doe at example.com"),
    ("to a dot b dot c dot d dot e dot f dot g dot h dot i dot j at example dot com", "email",
     "a dot b dot c dot d dot e dot f dot g dot h dot i dot j at example dot com"),
    ("x [at] a dot b dot c dot d dot e dot f dot g dot h dot com", "email", "x [at] a dot b dot c dot d dot e dot f dot g dot h dot com"),
    ("vier eins eins eins eins eins eins eins eins eins eins eins eins eins eins eins", "card",
     "vier eins eins eins eins eins eins eins eins eins eins eins eins eins eins eins"),
])
def test_disguised_spans_map_back_to_the_source(text, kind, shown):
    plain, more = pii.find_spans(text)
    assert (kind, shown) in [(k, text[a:b]) for k, a, b in plain + more]


@pytest.mark.parametrize("text", [None, "", "Look at example.com and dot the i.", "one two three", "un deux trois quatre", "we meet at noon", "Look at example.com now", "Il a 3 ans",
                                  "Room 5 at hotel.com", "I got 3 at amazon.com", "file_a at server.log"])
def test_clean_texts_have_no_spans(text):
    assert pii.find_spans(text) == ([], [])


def test_masking_keeps_rows_and_updates_lengths(spark, no_docs):
    rows = rows_of(["write a.b@c.de now", None, "", "clean"])
    out = {r["doc_id"]: r for r in pii.mask_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [out[i]["text"] for i in range(4)] == ["write <email> now", None, "", "clean"]
    assert out[0]["n_chars"] == len("write <email> now")
    assert pii.scan_report(no_docs).count() == 0


# --- quality, licences, fingerprints, languages ---


def test_quality_learns_a_marked_difference(spark, no_docs):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(["fine", "prose", "reads", "well"] if i % 2 else ["###", "$$$", "junk!!", "%%"], 30)), i % 2) for i in range(200)]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0), (902, "fine", None)], "doc_id long, text string, label int")
    model = quality.train(labelled.where("doc_id < 150 or doc_id >= 900"), labelled.select("doc_id", "label"))
    scored = quality.with_score(labelled, model, ["doc_id", "label"]).collect()
    held = [r for r in scored if 150 <= r["doc_id"] < 200]
    assert sum((r["score"] >= 0.5) == (r["label"] == 1) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 203
    assert model.score(["fine prose"]) == model.score(["other text", "fine prose"])[1]
    assert quality.train(labelled.where("false"), labelled).score(["x"])[0] == 0.5


@pytest.mark.parametrize("text, found", [
    ("Some text.\nReleased under the MIT License.", ["MIT"]),
    ("a | b |\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("# " + "\n# ".join(licences.SENTENCES[s] + "." for s in ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")), ["BSD-3-Clause"]),
    ("# " + "\n# ".join(licences.SENTENCES[s] + "." for s in ("bsd-conditions", "bsd-source", "bsd-binary")), ["BSD-2-Clause"]),
    (licences.SENTENCES["mit-grant"].replace(" of ", "\n * of ") + ":\n" + licences.SENTENCES["mit-notice"].upper() + ".", ["MIT"]),
    # Made-up owners.
    (". ".join(licences.SENTENCES[s] for s in ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")).replace("<owner>", "Example Works Inc."),
     ["BSD-3-Clause"]),
    *((". ".join(licences.SENTENCES[s] for s in ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")).replace("<owner>", " and ".join(["Works"] * n)),
       ["BSD-3-Clause"]) for n in (23, 5000)),
    ("Neither the name of a text. " + licences.SENTENCES["bsd-conditions"] + ". " + licences.SENTENCES["bsd-source"] + ". "
     + licences.SENTENCES["bsd-binary"] + ". " + licences.SENTENCES["bsd-names"], ["BSD-3-Clause"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nPreamble\n\n" + licences.SENTENCES["gpl-redistribute-2"] + ".", ["GPL-2.0"]),
    ("\n                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n",
     ["Apache-2.0"]),
    ("Copyright 2020 Jane Doe, licensed under the MIT License.", ["MIT"]),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General Public License as\n"
     "# published by the Free Software Foundation, either version 3 of the\n# License, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published "
     "by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("This was never released under the MIT License terms", []), ("", []), (None, []),
])
def test_licence_rules(text, found):
    assert [x[0] for x in licences.match_rules(licences.find_sentences(text))] == found


def test_every_licence_sentence_has_a_stem():
    assert all(any(s in text.lower() for s in licences.STEMS) for text in licences.SENTENCES.values() if "SPDX" not in text)


def test_licence_scan_gives_every_row(docs, no_docs, texts):
    assert licences.scan_licences(docs).count() == len(texts)
    assert licences.scan_licences(no_docs).count() == 0


def test_fingerprints_are_equal_for_equal_texts_and_close_for_close_ones(spark):
    rng = np.random.default_rng(2)
    a, b = (" ".join("".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(300)) for _ in range(2))
    texts = [a, a[:1500] + "xyz" + a[1500:], b, None, "", a, "abc"]
    frame = spark.createDataFrame([(i, t, a) for i, t in enumerate(texts)], "doc_id long, text string, other string")
    made = digest.with_fingerprints(frame, {"text": "f", "other": "g"})
    near = {r["doc_id"]: r["n"] for r in made.select("doc_id", digest.likeness("f", "g").alias("n")).collect()}
    assert near[0] == near[5] == 1.0 and near[1] > 0.8 > near[2] and near[3] == near[4]
    assert digest.fingerprints([a]) == digest.fingerprints([b, a])[1:]


def test_languages(spark, no_docs):
    # Two invented languages with letters of their own.
    rng = np.random.default_rng(3)
    words = {"xa": ["bado", "kifu", "remo", "tala"], "xb": ["źrem", "plök", "grünt", "szcz"]}
    rows = [(i, " ".join(rng.choice(words[k], 20)), k) for i, k in enumerate(["xa", "xb"] * 50)]
    model = language.train(spark.createDataFrame([*rows, (200, None, "xa"), (201, "bado", None)], "doc_id long, text string, lang string"))
    names, scores = model.predict(["tala remo bado", "Plök źrem", None, "", "123 !?", "remo"])
    assert names == ["xa", "xb", "und", "und", "und", "xa"] and all(0 <= s <= 1 for s in scores)
    assert language.train(no_docs).predict(["word"])[0] == ["und"]


# --- packing ---


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), min_size=1))
def test_patterns_place_every_piece_once(counts):
    placed = Counter()
    for times, content in packing.pack_histogram(counts, 64):
        assert times > 0 and sum(length * each for length, each in content) <= 64
        for length, each in content:
            placed[length] += times * each
    assert placed == counts


def test_packing_round_trip(docs, no_docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    found = packing.pack(packing.pieces(docs, path, 512), 512).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), {}, {}
    for r in found:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack(packing.pieces(no_docs, path)).count() == 0


def test_packing_keeps_the_training_order_and_copies_apart(spark, texts, tokenizer_dir, monkeypatch):
    """Sequence numbers rise with the training time, and no sequence holds the same piece twice."""
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    rows = [(i, f"{t or ''} number {i}", "en", "a" if i % 9 == 0 else "b", 1) for i, t in enumerate(texts * 3)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS), "").toPandas()
    repeated = mixed["doc_id"].duplicated()
    assert repeated.any()
    packed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(mixed.astype(object).values.tolist(), DOCS), "").toPandas()
    assert not packed.duplicated(["sequence_id", "doc_id", "start"]).any()
    runs = packed.groupby("segment")["sequence_id"].agg(["min", "max"])
    assert len(runs) == corpus_pipeline.SEGMENTS and (runs["min"].to_numpy()[1:] == runs["max"].to_numpy()[:-1] + 1).all()
    place = {d: i for i, d in reversed(list(enumerate(mixed["doc_id"])))}
    once = packed[~packed["doc_id"].isin(mixed["doc_id"][repeated])]
    assert (once["segment"] == [place[d] * corpus_pipeline.SEGMENTS // len(mixed) for d in once["doc_id"]]).all()


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "x\x1cy", "don't 'S it's, no.", "ÉCOLE Σας", "J̌", "\xa0a　b", "\x01 a", "a'll'd", "İs. ٣"])
def test_words_encode_as_whole_texts_do(text, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    ids = np.frombuffer(next(packing.WordEncoder(path).encode([text])), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


# --- near duplicates ---


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """prints: (id, fingerprint); the smallest id reachable."""
    best = {i: i for i, _ in prints}
    while True:
        new = {i: min(best[j] for j, y in prints if (x ^ y).bit_count() <= 4) for i, x in prints}
        if new == best:
            return best
        best = new


def test_near_duplicate_groups_match_brute_force(docs, no_docs, texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == dict(prints)
    assert {i: r["component_id"] for i, r in found.items()} == brute_components(prints)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_links_find_chains_of_close_fingerprints(spark):
    rng = np.random.default_rng(4)
    values = [int(x) for x in rng.integers(0, 2**63, 40)]
    for v in values[:20]:
        for _ in range(6):  # a chain, each at most 4 bits from the one before
            v ^= sum(1 << int(b) for b in rng.choice(63, int(rng.integers(1, 5)), replace=False))
            values.append(v)
    frame = spark.createDataFrame([(v,) for v in sorted(set(values))], "fingerprint long")
    ids = {v: i for i, v in enumerate(sorted(set(values)))}
    from ledgerlens.llm.components import smallest_reachable

    labels = spark.createDataFrame(list(ids.items()), "node long, label long")
    found = {r["node"]: r["label"] for r in smallest_reachable(simhash.links(frame), labels).collect()}
    expected = brute_components([(i, v) for v, i in ids.items()])
    assert found == {v: expected[i] for v, i in ids.items()}


def test_one_document_of_each_group_stays(spark, docs, texts):
    """Also where a row repeats, ids are null, or one id has two different texts."""
    other = "quite another text that shares its id with the first one"
    rows = [*rows_of(texts), rows_of(texts)[3], (0, other, "en", "a", 1), (900, other, "en", "a", 1), (None, texts[1], "en", "a", 1),
            *[(None, "only without an id", "en", "a", 1)] * 2, (None, "some more words without id", "en", "a", 1)]
    kept = simhash.keep_first_of_groups(spark.createDataFrame(rows, DOCS)).collect()
    groups = brute_components([(i, plain_fingerprint(r[1])) for i, r in enumerate(rows)])
    first = {}
    for i, group in groups.items():
        first[group] = min(first.get(group, (True, 0)), (rows[i][0] is None, rows[i][0] or 0))
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept) == sorted(first.values())
    assert {plain_fingerprint(other), plain_fingerprint(texts[0])} <= {plain_fingerprint(r["text"]) for r in kept}


# --- mixing ---


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ones = [s for s in names if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        over = [s for s in open_ones if target[s] > 3 * sizes[s] + 1e-9]
        if not over:
            return full | target
        full |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("sources", [("a", "b", None), ("one",), tuple("abcdefgh")])
def test_mix_reaches_its_targets(spark, texts, sources):
    frame = spark.createDataFrame(rows_of(texts, sources), DOCS)
    found = mixing.mix(frame).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        assert all(0 <= t <= 1 for t in r["positions"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    targets = plain_targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes) and len(found) == len(texts)
    assert sorted(map(str, mixing.mix(frame.repartition(5)).collect())) == sorted(map(str, found))


def test_a_changing_schedule_moves_a_source_to_the_end(spark):
    rows = [(i, "w " * 10, None, "ab"[i % 2], 20) for i in range(200)]
    schedule = mixing.Schedule(start=(0.0, 1.0), end=(1.0, 0.0))
    found = mixing.mix(spark.createDataFrame(rows, DOCS), schedule).select("source", F.explode("positions").alias("t")).collect()
    mean = {s: np.mean([r["t"] for r in found if r["source"] == s]) for s in "ab"}
    assert mean["a"] == pytest.approx(2 / 3, abs=0.02) and mean["b"] == pytest.approx(1 / 3, abs=0.02)


def test_default_weights_change_but_keep_their_averages(spark):
    default = mixing.Schedule()
    assert [(a + b) / 2 for a, b in zip(default.start, default.end)] == [5, 2, 1]
    rows = [(i, "word " * 10, "en", "abc"[i % 3], 0) for i in range(3000)]
    early = mixing.mix(spark.createDataFrame(rows, DOCS)).select("source", F.explode("positions").alias("t")).groupBy("source").agg(
        F.avg((F.col("t") < 0.5).cast("int")).alias("early")).collect()
    share = {r["source"]: r["early"] for r in early}
    for source, a, b in zip("abc", default.start, default.end):
        assert abs(share[source] - (0.5 * a + (b - a) / 8) / ((a + b) / 2)) < 0.01


def test_mixed_documents_keep_their_columns(docs, no_docs, texts):
    out = mixing.mixed_documents(docs)
    uses = Counter()
    for r in mixing.mix(docs).collect():
        uses[r["doc_id"]] += len(r["positions"]) if r["size"] else 1
    assert out.columns == docs.columns and Counter(r["doc_id"] for r in out.collect()) == +uses
    assert mixing.mix(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0


# --- vector search ---


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    data = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(300)] + [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 400)]
    odd = [(500, None), (520, [1.0, None, 0.0, 0.0]), (540, [float("nan")] * 4), (560, [float("inf")] * 4), (None, [9.0] * 4)]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    found = nearest.top_products(nearest.whole_vectors(frame), F.col("vec_id") % 20 == 0, 20).collect()
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in data}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest.top_products(nearest.whole_vectors(frame.where("vec_id in (0, 1)")), F.col("vec_id") % 20 == 0, 20).count() == 1
    assert nearest.top_products(nearest.whole_vectors(frame.where("false")), F.col("vec_id") % 20 == 0, 20).count() == 0


# --- language model ---


def test_language_model_scores(docs, no_docs, texts):
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, id_remainder(F.col("doc_id"), 10) != 0).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(texts)}
    trained = [i for i in tokens if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for i in trained for w in tokens[i])
    total = sum(counts.values())
    for i, words in tokens.items():
        r = found[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] < 0
    assert scoring.score_texts(no_docs, F.lit(True)).count() == 0
    assert scoring.score_texts(docs, F.lit(False)).where("isnan(score)").count() == 0


def test_mixture_is_learned_from_every_training_token(docs, monkeypatch):
    learn, seen = scoring.learn_weights, []
    monkeypatch.setattr(scoring, "learn_weights", lambda cells, distinct: seen.append(cells[:, 3].sum()) or learn(cells, distinct))
    scored = scoring.score_texts(docs, F.col("doc_id") % 2 == 0)
    assert seen == [scored.where("train").agg(F.sum("n_tokens")).first()[0]]


def test_totals_beyond_32_bits_stay_whole():
    """A word counted five thousand million times, in two blocks that ask for it."""
    keys, most = np.array([4, 7], np.uint64), np.array([2_500_000_000, 3], np.uint32)
    row = {"bucket": 0, "keys": scoring._packed(np.diff(keys, prepend=np.uint64(0))), "counts": scoring._packed(most)}
    answers = scoring._add_up(pa.Table.from_pylist([row | {"block": b} for b in (0, 1)], pa.schema(
        [("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])))
    assert scoring._totals(answers.slice(0, 1)).tolist() == [5_000_000_000, 6]


def test_mixture_is_a_distribution():
    """Over all words, known and not, the probabilities after a given word add up to 1."""
    weights = scoring.learn_weights(np.array([[3, 0.5, 0.1, 10.0], [3, 0.0, 0.01, 5.0]]), 3)
    assert weights.sum(1) == pytest.approx(1) and (weights[:, 2] > 0).all()
    assert scoring.learn_weights(np.array([[0, 0.0, 0.1, 10.0]]), 3)[0, 0] == 0  # an unknown first word has no pairs
    mixture = scoring.Mixture(weights, tokens=20, distinct=3)
    pairs, words = np.array([4, 3, 1, 0]), np.array([10, 8, 2, 0])
    assert (10 ** mixture.log10(np.full(4, 8), pairs, words)).sum() == pytest.approx(1)


# --- the pipeline ---


def test_stages_and_operators_take_odd_tables(spark, texts, no_docs, tokenizer_dir, monkeypatch):
    """Null ids, repeated rows and extra columns whose names the operators use themselves."""
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    rows = [*rows_of(texts), (None, "alpha beta gamma", None, None, None), (None, None, "en", "a", 3), (7, texts[7], "en", "b", 1)]
    clash = ["score", "label", "size", "start", "before", "train", "block", "fingerprint", "lang_pred", "lang_score", "source_size", "target"]
    odd = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in clash})
    for table in (odd, no_docs):
        docs = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
            assert docs.columns == table.columns, name
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == (table is odd)
    n = len(rows)
    assert scoring.score_texts(odd, id_remainder(F.col("doc_id"), 10) != 0).count() == n
    assert mixing.mix(odd).count() == n
    assert simhash.near_duplicate_groups(odd).count() == n
    assert pii.scan_report(odd).count() == n
    assert licences.scan_licences(odd).count() == n
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (2, 0)], "doc_id long, label int")
    assert quality.with_score(odd, quality.train(odd, labels), ["doc_id"]).count() == n


def test_pipeline_removes_only_what_its_stages_reject(spark, docs, texts):
    import corpus_pipeline

    kept = {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(texts) if re.search(r"[^\W\d_]", t or "")}


def test_pipeline_keeps_documents_when_no_row_has_a_language(spark, docs, texts):
    import corpus_pipeline

    kept = corpus_pipeline.identify_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {r["doc_id"] for r in kept} == {i for i, t in enumerate(texts) if re.search(r"[^\W\d_]", t or "")}
    assert all(r["lang"] is None for r in kept)
