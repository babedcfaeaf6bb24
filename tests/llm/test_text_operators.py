"""Near copies, languages, URLs, page text, mixing and token files on small odd tables."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schedule_analytics.llm import html_text, language, mixing, near_dedup, token_files, url_filter
from schedule_analytics.llm.components import connected_components
from schedule_analytics.session import fresh_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(200, 260)] + [(7, 7), (300, 301), (301, 300)]
    found = connected_components(spark.createDataFrame(edges + [(None, 1)], "a long, b long")).collect()
    want = {i: 0 for i in range(31)} | {i: 100 for i in [100, *range(200, 260)]} | {300: 300, 301: 300}
    assert {r.node: r.root for r in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def _near_texts() -> list[str | None]:
    """Families of edited copies, made up for the test, beside blanks and short texts."""
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "ONE  two", "a b a b a b", "b a b a"]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.randint(8, 120))]
        for _ in range(12):
            edited = [rnd.choice(vocabulary) if rnd.random() < 0.04 else w for w in base]
            texts.append(" ".join(edited[: rnd.randint(len(base) * 8 // 10, len(base))]))
    return texts


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_equal_all_comparisons(spark, words):
    texts = _near_texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    got = near_dedup.near_copies(df, words=words).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }
    assert len(set(root)) < len(texts) - 20


def test_near_copies_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_copies(df).collect() == []


def test_held_out_languages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang is not null and text is not null")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    assert set(model.samples) == {"de", "en", "es", "fr"}
    assert max(map(len, model.samples.values())) <= language.SAMPLE_CHARS
    test = docs.where("doc_id % 2 = 1")
    found = language.identify(test, model).join(test.select("doc_id", "lang"), "doc_id").collect()
    right = sum(r.lang_pred == r.lang for r in found) / len(found)
    assert right > 0.97 and all(0 <= r.score <= 1 for r in found)


def test_few_texts_fill_the_sample(spark):
    """Texts made up for the test: long ones with a common opening, one of them twice, and one of wide characters."""
    rnd = random.Random(6)
    opening = "all rights reserved " * 30
    texts = [opening + " ".join(f"{rnd.choice('abcdef')}{rnd.choice('xyz')}" for _ in range(3000)) for _ in range(3)]
    rows = [(i, t, "en") for i, t in enumerate([*texts, texts[0]])]
    rows += [(10 + i, letter * 30_000, "zh") for i, letter in enumerate("漢字文")]
    samples = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string")).samples
    assert len(samples["en"]) == sum(len(t) + 1 for t in texts)
    assert language.SAMPLE_CHARS - 3 <= len(samples["zh"]) <= language.SAMPLE_CHARS
    assert all(letter.encode() in samples["zh"] for letter in "漢字文")


def test_texts_without_letters_have_no_language(spark):
    texts = [None, "", " 12 !?", "der Hund", "the dog", "the dog " * 30_000, "漢字"]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model = language.LanguageModel({"de": b"der hund und die katze ", "en": b"the dog and the cat "})
    found = {r.doc_id: r.lang_pred for r in language.identify(df, model).collect()}
    assert [found[i] for i in range(6)] == ["und", "und", "und", "de", "en", "en"] and found[6] != "und"
    empty = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(df, empty).collect()} == {"und"}


def test_phrases_are_longest_matches():
    sample, text = b"abcabdab", b"abdabcxbca"
    parser = language.Parser(language.LanguageModel({"x": sample}))
    count, at = 0, 0
    while at < len(text):
        size = max(1, max(n for n in range(len(text) - at + 1) if text[at : at + n] in sample))
        count, at = count + 1, at + size
    # The byte in no sample is a phrase of its own in both counts.
    assert abs(int(parser.phrases([np.frombuffer(text, dtype=np.uint8)])[0, 0]) - count) <= 1


RULES = (("org", "/", "allow"), ("bad.org", "/x", "block"), ("com", "/spam/", "block"), ("com", "/spam/ok", "allow"))


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    canonical = '<link href="{}" rel="canonical">'
    pages = [
        (1, "https://A.com/spam/1", None, "com/spam/", "block"),
        (2, "http://a.com/spam/ok", canonical.format("/spam/1"), "com/spam/ok", "allow"),
        (3, "http://b.net/p?q=1#f", canonical.format("http://a.com/spam/1"), None, "block"),
        (4, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://b.net/p?q=1">', None, "block"),
        (5, "http://c.net/other", "", None, "allow"),
        (6, "https://sub.bad.org/xy", None, "bad.org/x", "block"),
        (7, "https://notbad.org/xy", None, "org/", "allow"),
        (8, None, None, None, "allow"),
        (9, "no address", None, None, "allow"),
        (10, "x://h.org", None, None, "allow"),
        (10, "x://h.org", None, None, "allow"),
    ]
    df = spark.createDataFrame([(i, u, h, "clash") for i, u, h, _, _ in pages], "page_id int, url string, html string, rule string")
    got = url_filter.judge_urls(df, url_filter.page_links(df), RULES).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got) == sorted((i, r or "", v) for i, _, _, r, v in pages)
    parts = {r.page_id: (r.host, r.path) for r in got}
    assert parts[1] == ("a.com", "/spam/1") and parts[3] == ("b.net", "/p") and parts[8] == parts[9] == ("", "")


def test_main_text_of_odd_markup():
    page = html_text.Page(
        "<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body class=has-sidebar><header>H</header>"
        "<div class='cookie-notice'>C</div><article><header><h1>Head\n line</h1></header><p>one<b> b&amp;c</b>"
        "<p>t<i>w</i>o<br>x <!-- n --><script>var a='</p>'</script><div id=comments>R</div>&eacute; 1 < 2</article>"
        "<aside>A</aside><footer>F"
    )
    assert page.text(()) == "Head line one b&c two x é 1 < 2"
    assert html_text.Page("").text(()) == "" and html_text.Page("plain <b>x</b>y").text(()) == "plain xy"


def test_topics_of_an_article_are_no_page_parts():
    page = html_text.Page(
        "<div class=related-posts>R</div><article class='post has-comments'><section id=related-work>one</section>"
        "<h2 id='social-history'>two</h2><h3 id=search>three</h3><p class='notice-period'>four</p>"
        "<div class='box social-share'>S</div><div role=search>Q</div><div id=comments>C</div></article>"
    )
    assert page.text(()) == "one two three four"


def test_site_templates_are_removed(spark):
    """Pages made up for the test: one block recurs on all pages of a host, one article has many copies."""
    source = "<body><div>Buy our things</div><div><p>Story {0}</p><p>More {0}</p></div></body>"
    pages = [(i, "http://a.com/%d" % i, source.format(i), 1) for i in range(20)]
    pages += [(i, "http://b.com/%d" % i, "<p>Same story</p>", 1) for i in range(100, 130)]
    pages += [(200, "http://c.com/", source.format("x"), 1), (201, None, None, 1), (202, "http://a.com/", "", 1)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string, text int").repartition(3)
    got = {r.page_id: r.text for r in html_text.extract_text(df, html_text.site_templates(df)).collect()}
    want = {i: f"Story {i} More {i}" for i in range(20)} | {i: "Same story" for i in range(100, 130)}
    assert got == want | {200: "Buy our things Story x More x", 201: "", 202: ""}


def test_templates_of_one_section_are_removed(spark):
    """Pages made up for the test: one block recurs in a small section of a large host."""
    blocks = "<body><div>{1}</div><div><p>Story {0}</p></div></body>"
    pages = [(i, f"http://a.com/shop/{i}?x=1", blocks.format(i, "Buy our things")) for i in range(20)]
    pages += [(i, f"http://a.com/news/{i}", blocks.format(i, f"On day {i}")) for i in range(20, 100)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in html_text.extract_text(df, html_text.site_templates(df)).collect()}
    assert got == {i: f"Story {i}" if i < 20 else f"On day {i} Story {i}" for i in range(100)}


def test_targets_share_what_full_sources_leave():
    assert mixing.target_words([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.target_words([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.target_words([0, 5], [1, 1]) == [0, 5] and mixing.target_words([], []) == []


def test_quotas_are_split_without_loss():
    quotas = np.array([700, 20, 0, 3])
    parts = list(mixing.split_quotas(quotas, 7, np.random.default_rng(1)))
    assert (sum(parts) == quotas).all() and {int(p.sum()) for p in parts} <= {103, 104}


def test_mixing_meets_its_targets(spark):
    rnd = random.Random(2)
    names = ["b", "a", None, "", "c"]
    rows = [(i, rnd.choice(names), "w " * rnd.randint(0, 80), i % 3) for i in range(1500)]
    rows += [(2000, "a", None, 0), (2001, "void", "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    mixed = mixing.mix(df, (5, 2, 1), 4).collect()
    assert [tuple(r) for r in mixed] == [tuple(r) for r in mixing.mix(df, (5, 2, 1), 4).collect()]
    assert set(map(tuple, mixed)) <= set(rows)
    assert max(Counter(r.doc_id for r in mixed if r.text).values()) <= 3
    size, taken = defaultdict(int), defaultdict(int)
    for group, words in (rows, size), (map(tuple, mixed), taken):
        for _, source, text, _ in group:
            words[source] += len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    targets = mixing.target_words([size[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))])
    assert [taken[s] for s in order] == pytest.approx(targets, rel=0.01, abs=5)
    assert mixing.mix(df.where("false"), (1,), 4).collect() == []
    assert mixing.mix(df, (5, 2, 1)).rdd.getNumPartitions() == 1
    assert [mixing.shards_for(n) for n in (0, 10**6, 10**9, 10**12)] == [1, 4, 64, 20_000]


def test_long_document_does_not_keep_a_source_from_its_target(spark):
    """One document longer than what is missing lies before most blocks; all of those can still close the gap."""
    rows = [(i, "a", "w " * 20) for i in range(3000)] + [(i, "b", "w " * 20) for i in range(10_000, 12_600)]
    block = mixing._block("id", F.lit(mixing.LEAST_BLOCKS), 0)
    early = spark.range(20_000, 40_000).where(block == 5).first().id
    df = spark.createDataFrame(rows + [(early, "a", "w " * 40_000)], "doc_id long, source string, text string")
    mixture = mixing.plan_mixture(df, (1, 3), 4)
    taken = mixture.place(mixture.sizes, "id", "source").where("source = 'a'")
    taken = taken.agg(F.sum(F.col("size") * F.coalesce(F.size("__copies"), F.lit(0)))).first()[0]
    target = mixture.sources.where("source = 'a'").first().target
    assert 20_000 < target < 40_000 and taken == pytest.approx(target, abs=20)


def test_token_files_give_back_the_librarys_ids(spark):
    rnd = random.Random(8)
    letters = "aabeé.,!?' \n\t1Aßñ漢\x1c"
    texts = ["", None, "Hello, World!! it's", "x" * 5000, "the cat " * 40_000, "<|endoftext|>"]
    texts += ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 50))) for _ in range(800)]
    rows = [(3 * i, t, "clash") for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    path, definition = fresh_folder(spark, "test-tokens"), open(TOKENIZER, encoding="utf-8").read()
    df = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    token_files.write_tokens(df, path, lambda: token_files.library_tokenizer(definition), 2)
    library, start = Tokenizer.from_file(TOKENIZER), 0
    library.encode_special_tokens = True
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[3 * i].ids, dtype="<u4").tolist() == ids and got[3 * i].start == start
        start += len(ids)
    empty = fresh_folder(spark, "test-tokens")
    token_files.write_tokens(df.where("false"), empty, lambda: token_files.library_tokenizer(definition), 2)
    assert token_files.read_tokens(spark, empty).collect() == []


def test_segments_decode_and_notice_damage():
    draw = np.random.default_rng(3)
    size = token_files.LANES * token_files.STEPS
    for tokens in (np.array([7]), np.full(size + 1, 5), draw.zipf(1.3, 3 * size + 17) % 60_000, np.arange(50_000)):
        segment = token_files.encode_segment(tokens.astype(np.int64))
        assert (token_files.decode_segment(segment, len(tokens)) == tokens).all()
    segment["checksums"][0] = zlib.crc32(b"other")
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(segment, len(tokens))
