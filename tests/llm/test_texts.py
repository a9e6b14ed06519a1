"""Text operators against plain computations on small rows made up for the tests."""

import random
import re
import string

import numpy as np
import pytest
import tiktoken

from courtflow.llm import bpe, classifier, html_text, packing, pii, rules, secret_scan, simhash

# Characters that word and token borders hinge on.
LETTERS = "ab E's't  \n\t\x1c\x85\xa0é1２٣漢字🎉.,!'lĺİΣσ̈<|>"


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(5)
    texts = ["".join(r.choice(LETTERS) for _ in range(r.randrange(60))) for _ in range(1500)]
    return [*texts, "", " ", "a" * 5000, " " * 50, "ab" * 3000, "<|endoftext|> b"]


def test_tokens_equal_the_tiktoken_library(odd_texts):
    own = bpe.Encoder(bpe.parse_ranks(bpe.rank_file()))
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text, ids in zip(odd_texts, own.encode(odd_texts)):
        ids = np.frombuffer(ids, "<i4").tolist()
        assert ids == other.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


def test_word_by_word_tokens_equal_whole_texts(odd_texts):
    own = packing.WordTokenizer(packing.tokenizer_definition())
    for text, ids in zip(odd_texts, own.encode(odd_texts)):
        assert np.frombuffer(ids, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_letters_are_not_split_one_by_one():
    """Letters of any script and one mark after them are encoded without asking the tokenizer where to part them."""
    r = random.Random(5)
    words = ["".join(r.choices(s, k=7)) + r.choice(["", ".", ",", "'"]) for s in ("abcXYZ", "éàüßÆ", "дЖщ", "λΣς", "한국어", "ไทย", "ªʰǅ") for _ in range(60)]
    texts = [" ".join(words), "l'été d'août, it's 'seen' x2, a_b c__ ’tis İzmİr. e\u0301a\u0327! \u1112\u1161 ก็ 'll."]
    own = packing.WordTokenizer(packing.tokenizer_definition())
    split, asked = own.split, []
    own.split = lambda s: asked.append(s) or split(s)
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) < 60


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(packing, "CACHED", 10)
    own = packing.WordTokenizer(packing.tokenizer_definition())
    normalize, new = own.normalize, []
    own.normalize = lambda s: new.extend(s.split()) or normalize(s)
    for i in range(20):
        own.encode(["often " + " ".join(f"w{i}x{k}" for k in range(12))])
        assert len(own.words) + len(own.earlier) < 50
    assert new.count("often") == 1


def test_plan_packs_every_length_and_wastes_little():
    r = random.Random(3)
    for many in (1, 5, 400):
        histogram = {r.randrange(1, 4097): r.randrange(1, 50) for _ in range(many)}
        packed = {}
        for repeats, lengths in packing.plan(histogram):
            assert repeats > 0 and sum(lengths) <= 4096
            for length in lengths:
                packed[length] = packed.get(length, 0) + repeats
        assert packed == histogram
    sequences = sum(n for n, _ in packing.plan(histogram))
    assert sequences <= 1.02 * max(sum(k * n for k, n in histogram.items()) / 4096, sum(n for k, n in histogram.items() if k > 2048))


def test_personal_data_and_secrets_equal_plain_patterns():
    def plain(text, patterns, order):
        found = [(k, *m.span()) for k, p, good in patterns for m in re.finditer(p, text) if good(m[0])]
        return sorted(found, key=lambda s: (s[1], order.index(s[0])))

    digits = lambda s: re.sub(r"[^0-9]", "", s)
    personal = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and pii._luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    secret = [
        ("access", "AKIA[A-Z0-9]+", lambda s: len(s) >= 18),
        ("hex", "[0-9a-f]+", lambda s: len(s) >= 16),
    ]
    r = random.Random(2)
    parts = ["a", "b@", "@", ".", "1", "23", "456", "-", " ", "+1", "(", "4111 1111", "11", "é", "_"]
    keys = ["abcdef0123", "0f", "AKIA", "ABCD1234", "Z", ".", "é", "\n", "token"]
    for _ in range(8000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(40)))
        assert pii.base_spans(text) == plain(text, personal, pii.KINDS), text
        text = "".join(r.choice(keys) for _ in range(r.randrange(20)))
        assert secret_scan.base_spans(text) == plain(text, secret, secret_scan.KINDS), text


def test_assignments_and_incompressible_strings():
    # Made-up credentials.
    text = 'Api_Key = "q8Zt5LmX2vRw9"; token: short; bearer xK9v2LqP7zRt4WmB8nYc and bearer zzzzzzzzzzzzzzzzzzzz1'
    assert secret_scan.base_spans(text) == [("assign", 0, 24)]
    novelty = secret_scan.Novelty(secret_scan.IDENTIFIERS)
    found = [text[a:b] for _, a, b in secret_scan.novel_spans(text, novelty, secret_scan.NOVELTY)]
    assert "xK9v2LqP7zRt4WmB8nYc" in found and "zzzzzzzzzzzzzzzzzzzz1" not in found


def test_every_incompressible_string_of_a_sensitive_passage():
    # Made-up credentials.
    r = random.Random(3)
    line = lambda n, signs=string.ascii_letters + string.digits + "+/": "".join(r.choice(signs) for _ in range(n))
    key, letters, before, after = [line(64) for _ in range(20)], line(16, string.ascii_letters), line(24), line(24)
    key_text = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(key) + "\n-----END PRIVATE KEY-----"
    filler = "and this is what it was used for on that day in the end "
    texts = {key_text: key, f"Bearer {letters}": [letters], f"{before} is my password": [before], f"The secret {filler}was {after}": [after]}
    novelty = secret_scan.Novelty(secret_scan.IDENTIFIERS)
    for text, want in texts.items():
        assert [text[a:b] for _, a, b in secret_scan.novel_spans(text, novelty, secret_scan.NOVELTY)] == want
    assert secret_scan.novel_spans(f"{before} {filler * 9} password", novelty, secret_scan.NOVELTY) == []


def test_masking_covers_overlaps_once():
    spans = [("email", 2, 6), ("card", 4, 8), ("ip", 10, 12)]
    assert pii.sanitise("abcdefghijklmn", spans) == "ab[EMAIL]ij[IP]mn"


def test_repeated_words_equal_a_plain_count():
    r = random.Random(1)
    for _ in range(500):
        words = [r.choice([b"a", b"b", b"c", b"d"]) for _ in range(r.randrange(25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert rules.repeated_words(words) == len(covered)


def test_measures_equal_plain_counts():
    r = random.Random(7)
    parts = ["a", "Bc", "é#", "$%", "|", " ", "\n", "\n\n", "\t", "x y", "\x85", "<&>"]
    for _ in range(1000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert rules.judge(text, None, {})[:4] == want, text


def test_prose_is_near_its_language_and_symbols_are_not():
    prose = "The house of the old man is at the end of a road, and it was built for one that liked to be alone. "
    prose = " ".join(f"{prose}{i}" for i in range(12)) + "".join(f" word{chr(97 + i)}" for i in range(20))
    classes = (rules.class_counts(prose) / len(prose)).tolist()
    english = rules.Reference(classes, {"the": 0.12, "of": 0.08, "a": 0.04, "and": 0.04, "is": 0.04})
    assert rules.class_distance(prose, [english]) < rules.MAX_CLASS_DISTANCE
    assert rules.class_distance("### $$$ a&&& " * 40, [english]) > rules.MAX_CLASS_DISTANCE
    assert rules.word_distance(prose.lower().encode().split(), english) < rules.MAX_WORD_DISTANCE
    assert rules.word_distance(b"buy cheap watches now ".split() * 50, english) > rules.MAX_WORD_DISTANCE
    assert rules.judge("", "en", {"en": english})[:7] == (0, 0, 0, 0, 0, True, False)


def test_fingerprint_follows_its_definition():
    import xxhash

    for text in ("A b c d A b c", "one", "Two words", "É É É É"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint(" \n") == 0


def test_minimum_cut_is_the_cheapest_labelling():
    r = random.Random(4)
    for _ in range(300):
        n = r.randrange(1, 8)
        scores = [r.uniform(-3, 3) for _ in range(n)]
        edges = [(r.randrange(n), r.randrange(n), r.uniform(0, 2)) for _ in range(2 * n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(label):
            own = sum(abs(s) for s, keep in zip(scores, label) if (s > 0) != keep)
            return own + sum(c for a, b, c in edges if label[a] != label[b])

        best = min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_article_without_its_surroundings():
    page = (
        "<html><body class='has-sidebar'><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>We use cookies</p></div>"
        "<article><h1>Title &amp; more</h1><p>First  <b>bold</b>\n text<p>Short.<script>x='</p>'</script>"
        "<div class='comments'><p>Nice one</p></div></article><aside>Other</aside><footer>&copy; me"
    )
    assert html_text.main_text(page) == "Title & more\nFirst bold text\nShort."
    assert html_text.main_text("") == html_text.main_text("<p> </p>") == ""


@pytest.mark.parametrize("wrapper", ["form", "div class='with-sidebar'", "div id='header-fixed'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_a_wrapper_around_the_page_hides_no_text(wrapper, inner):
    text = "This long paragraph tells at some length what happened on the day when the old bridge was opened to the public again."
    page = (
        f"<body><{wrapper}><nav><a href=/>Home</a></nav><{inner}><p>{text}</p><p>Short.</p><p>{text}</p></{inner}>"
        f"<footer>All rights reserved</footer></{wrapper.split()[0]}></body>"
    )
    assert html_text.main_text(page) == f"{text}\nShort.\n{text}"


PROSE = "This long paragraph tells at some length what happened on the day when the old bridge was opened to the public again."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One short line.</p><p>Another one.</p><p>The end.</p>", "One short line.\nAnother one.\nThe end."),
        (f"<article><div class='header'><h1>A title</h1></div><p>{PROSE}</p></article>", f"A title\n{PROSE}"),
        (f"<article><p>{PROSE}</p><section class='market-share'><p>{PROSE}</p></section></article>", f"{PROSE}\n{PROSE}"),
        (f"<article><p>{PROSE}</p><ul><li><a href=/1>First source</a><li><a href=/2>Second</a></ul></article>", f"{PROSE}\nFirst source\nSecond"),
        (f"<article><p>{PROSE}</p><div class='share'><a href=/1>Share</a></div><nav><a href=/>Up</a></nav></article>", PROSE),
        ("<nav><a href=/>Home</a></nav><p>Short.</p><footer>Rights</footer>", "Short."),
    ],
)
def test_nothing_of_the_article_is_lost(page, text):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == text


def test_unclosed_tags_take_linear_time():
    import time

    def seconds(n):
        page = "<article>" + "<b>some text<hr>" * n
        start = time.process_time()
        assert html_text.main_text(page).count("some text") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(16_000) < 10 * max(seconds(4000), 0.02)


def test_network_learns_and_reads_to_the_end():
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    good = [" ".join(word() for _ in range(80)).encode() for _ in range(150)]
    bad = [t[:300] + b" ### $$$ " * 10 for t in good]
    network = classifier.fit(good[:100] + bad[:100], [1] * 100 + [0] * 100, updates=150)
    assert network.score(good[100:]).min() > network.score(bad[100:]).max()
    alone, together = network.score([bad[0]]), network.score([good[0], bad[0], b"", good[1]])
    assert together[1] == pytest.approx(alone[0], abs=1e-5)
    assert len(network.score([])) == 0 and 0 <= network.score([b""])[0] <= 1
