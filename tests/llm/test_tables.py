"""Text operators as Spark jobs: odd rows, links and places, on small tables made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtflow.llm import bpe, classifier, embeddings, html_text, packing, pii, rules, secret_scan, simhash, url_filter
from courtflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, score string, ids int, kind string, length int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, a null id, and columns named like results."""
    texts = [(1, None), (2, ""), (3, "same words here again"), (3, "same words here again"), (4, "same words here again")]
    texts += [(None, "no id at all"), (5, "long " * 50_000), (6, "mail me@example.com now")]
    return spark.createDataFrame([(i, t, "s", 1, "k", 2) for i, t in texts], SCHEMA)


NETWORK = classifier.fit([], [])
OPERATORS = {
    "secrets": secret_scan.find_secrets,
    "near duplicates": simhash.near_duplicates,
    "byte BPE": lambda d: bpe.decode_ids(bpe.encode_texts(d, bpe.rank_file()), bpe.rank_file()),
    "personal data": pii.find_personal_data,
    "masking": pii.mask_personal_data,
    "rules": lambda d: rules.quality_rules(d, lang_col="kind"),
    "classifier": lambda d: classifier.score_texts(d, NETWORK),
    "main text": lambda d: html_text.extract_main_text(d, ("doc_id",), "text"),
    "addresses": lambda d: url_filter.filter_urls(d, "doc_id", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(odd, name):
    assert sorted(str(r.doc_id) for r in OPERATORS[name](odd).collect()) == sorted(str(r.doc_id) for r in odd.collect())
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_packed_pieces_follow_each_other(odd):
    definition = packing.tokenizer_definition()
    rows = packing.pack_documents(odd, definition, tokens=4096, with_ids=True).collect()
    assert sum(r.doc_id == 5 for r in rows) == 13 and packing.pack_documents(odd.limit(0), definition).count() == 0
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0) and len(r.ids) == r.length
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096 and [r.length for r in rows if r.doc_id in (1, 2)] == [1, 1]


def test_components_equal_a_walk(spark):
    r = random.Random(8)
    edges = [(r.randrange(120), r.randrange(120)) for _ in range(90)] + [(i, i + 1) for i in range(200, 240)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == label
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_equal_all_pairs(spark):
    r = random.Random(9)
    base = [r.getrandbits(64) for _ in range(60)]
    values = {v ^ sum(1 << b for b in r.sample(range(64), r.randrange(6))) for v in base for _ in range(5)} | {0}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    want = {tuple(sorted((signed(a), signed(b)))) for a in values for b in values if a != b and (a ^ b).bit_count() <= 3}
    assert {(p.a, p.b) for p in simhash.near_pairs(table).collect()} == want and want


def test_near_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 12))
    vectors = np.concatenate([c + rng.standard_normal((12, 12)) * 0.22 for c in centres]).tolist()
    vectors += [vectors[0], vectors[0], [x * 7 for x in vectors[5]]]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows = list(enumerate(vectors + odd))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(unit))
    for _ in range(50):
        for i, j in zip(*np.nonzero(linked)):
            label[i] = label[j] = min(label[i], label[j])
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(1).tolist() and linked.any()
    assert [found[i].component_id for i in range(len(unit))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(unit), len(rows)))


def test_links_do_not_depend_on_the_size_of_tiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((30, 8)), 20, 0) + rng.standard_normal((600, 8)) * 0.15
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    whole = sorted(embeddings.near_vectors(rows).collect())
    monkeypatch.setattr(embeddings, "TILE_BYTES", 40 * 8 * 8)
    assert sorted(embeddings.near_vectors(rows).collect()) == whole
    assert sum(r.n_links for r in whole) > 600


def test_blocks_of_tiles_find_all_links():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.standard_normal((9, 6)), 200, 0) + rng.standard_normal((1800, 6)) * 0.1
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes, copies = np.arange(1800) * 3, np.arange(1800) % 4 + 1
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    axes = embeddings.rotation(unit, 6)
    found, links, root = embeddings.tile_links((nodes, copies, vectors), None, axes, 0.95)
    assert dict(zip(found, links)) == {n: c for n, c in zip(nodes, alike @ copies) if c}
    a, b = ((nodes[s], copies[s], vectors[s]) for s in (slice(0, 700), slice(700, 1800)))
    found, links, root = embeddings.tile_links(a, b, axes, 0.95)
    across = alike.copy()
    across[:700, :700] = across[700:, 700:] = False
    assert dict(zip(found, links)) == {n: c for n, c in zip(nodes, across @ copies) if c}
    assert set(root) <= set(found)


def test_odd_tables_of_vectors(spark):
    schema = "vec_id long, embedding array<double>, node long, v string, component_id int"
    assert embeddings.near_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [1.0, 0.0], 1, "a", 1), (1, [1.0, 0.0], 1, "a", 1), (None, [0.0, 1.0], 1, "a", 1), (None, None, 1, "a", 1)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in found) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_a_term_that_always_stands_beside_an_address_is_marked(spark):
    # Made-up people.
    texts = [f"{a} Zorblatt writes from zo@example.com {b}" for a, b in zip("abcdef", ("one", "two", "three", "four", "five", "six"))]
    texts += [f"nothing to see writes from here {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.personal] for r in pii.find_personal_data(docs).collect()}
    assert ("removed", "Zorblatt") in spans[0] and ("email", "zo@example.com") in spans[0] and spans[10] == []
    assert not any(text in ("writes", "from") for _, text in spans[0])
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert "Zorblatt" not in masked[0] and "[EMAIL]" in masked[0] and masked[10] == texts[10]


def marked_terms(docs):
    """The revealing terms found in each text of ``docs``, by id."""
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = pii.find_personal_data(docs).collect()
    return {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.personal if s.kind in (pii.TERM, pii.REMOVED)] for r in found}


def test_a_rare_name_beside_an_address_seen_once_is_marked(spark):
    # A made-up person.
    texts = ["Quibbleton writes from qu@example.com today"] + [f"nothing to see writes from here today {i}" for i in range(60)]
    terms = marked_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert terms[0] == ["Quibbleton"] and not any(terms[i] for i in range(1, 61))


def test_a_revealing_name_is_marked_in_the_whole_text(spark):
    # A made-up person.
    text = f"Write to qu@example.com today. {'nothing to see here ' * 50} Yours, Quibbleton. {'nothing to see ' * 50} Quibbleton"
    texts = [text] + [f"write yours to nothing see here today {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert marked_terms(docs)[0] == ["Quibbleton"] * 2
    assert "Quibbleton" not in pii.mask_personal_data(docs).where("doc_id = 0").first().text


def test_copies_do_not_hide_a_revealing_name(spark):
    # A made-up person.
    texts = ["Quibbleton writes from qu@example.com today"] * 30 + [f"nothing to see writes from here today {i}" for i in range(60)]
    terms = marked_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(terms[i] == ["Quibbleton"] for i in range(30)) and not any(terms[i] for i in range(30, 90))


def test_rare_words_of_a_text_full_of_them_are_not_marked(spark):
    # Made-up people.  Every text has ten words of its own; one name meets its address in three texts.
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghijklm") for _ in range(9))
    texts = [" ".join(word() for _ in range(10)) + f" seen at {chr(97 + i % 26)}{i}@example.com" for i in range(200)]
    for i in range(3):
        texts[i] = f"{texts[i]} seen zo@example.com Zorblatt"
    terms = marked_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(terms[i] == ["Zorblatt"] for i in range(3)) and not any(terms[i] for i in range(3, 200))


def test_masking_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "a@b.com", 1, 2, 3, True)], "doc_id long, text string, digest int, terms int, row int, Kept boolean")
    assert [tuple(r) for r in pii.mask_personal_data(docs).collect()] == [(1, "[EMAIL]", 1, 2, 3, True)]


def test_different_texts_with_one_id_are_judged_apart(spark):
    a, b = ("one two three four five six seven eight", "quite another text about something else entirely here")
    rows = [(1, a), (1, b), (1, b), (2, a), (3, b), (4, "a third text that is like no other one"), (None, a)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), rows[5], (None, a)], key=str)


def test_references_are_learnt_for_every_language(spark):
    # Made-up languages: some common words between words of their own.
    r = random.Random(5)
    common = {"xa": ["sul", "mo", "per", "che"], "xb": ["tuk", "ne", "ja", "oli"]}
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(7))

    def prose(lang):
        return " ".join(r.choice(common[lang]) if r.random() < 0.4 else word() for _ in range(200))

    rows = [(i, prose(lang), lang) for i, lang in enumerate(["xa", "xb"] * 30)]
    rows += [(100, prose("xb"), "xa"), (101, " ".join(word() for _ in range(200)), "xa"), (102, prose("xa"), "xc"), (103, prose("xa"), None)]
    rows += [(200 + i, rows[0][1], "xb") for i in range(300)]  # copies of one text under the wrong language
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = rules.learn_references(docs)
    assert set(references) == {"xa", "xb"} and all(set(w) <= set(references[x].words) for x, w in common.items())
    kept = {r.doc_id for r in rules.keep_by_rules(docs).collect()}
    assert kept == {*range(60), 102, 103}


def test_verdicts_vary_within_a_suffix(spark):
    names = ["garden", "library", "museum", "station", "college"]
    good = [f"https://{a}{b}.example.org/{i}" for i, (a, b) in enumerate((a, b) for a in names for b in names)] * 4
    bad = [f"https://{a}-{b}.example.org/{i}" for i, (a, b) in enumerate((a, b) for a in ("casino", "cheap-pills") for b in names)] * 4
    pages = spark.createDataFrame(list(enumerate([*good, *bad])), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(good))] == ["allow"] * len(good)
    assert [verdicts[i] for i in range(len(good), len(verdicts))] == ["block"] * len(bad)
    labelled = spark.createDataFrame([(u, "garden" in u) for u in good], "url string, blocked boolean")
    chosen = url_filter.filter_urls(pages, labelled=labelled).where("verdict = 'block'").count()
    assert 0 < chosen < pages.count()


def test_longest_rule_decides(spark):
    urls = {
        "https://www.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/1#t": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://example.com": ("example.com", "", None, None),
        "no address": ("", "", None, None),
    }
    rows = url_filter.filter_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")).collect()
    for row, (host, path, rule, verdict) in zip(sorted(rows, key=lambda r: r.page_id), urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])


def test_classifier_on_held_out_labels(spark, medium):
    found = classifier.document_quality(spark, medium).where("held_out")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.93


def test_classifier_learns_from_whole_texts(spark, monkeypatch):
    texts = [f"{i} " + "long " * 5000 + "end" for i in range(20)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    monkeypatch.setattr(classifier, "fit", lambda learnt, labels: learnt)
    learnt = classifier.train(docs, docs.select("doc_id", "quality"))
    assert learnt and {t.decode() for t in learnt} <= set(texts)


def test_pipeline_keeps_columns_until_it_packs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
