"""Quality rules, URL filters, personal data and page texts against plain versions."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from salescope.llm import html, personal, quality, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(8)
    parts = ["a ", "b\t", "é#", "\n", " \x0b", "c. ", "d ", "<x>\r\n", "a b c d e f g h i ", "one. "]
    texts = [None, "", " \n ", "a b c d e f g h", "\x1c \x85", *("".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(150))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = {r.doc_id: r for r in quality.judge_documents(frame).collect()}
    assert {i: tuple(r[n] for n in names) for i, r in rows.items()} == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows.values())


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_documents(docs).join(labels, "doc_id").where("n_words >= 20 and n_repeat_words = 0")
    good, bad = (judged.where(f"quality = {q}").agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.98 and bad < 0.05


def test_url_rules_and_templates(spark):
    given = {
        "http://A.example.ORG/es/7?x": ("a.example.org", "/es/7", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#y/": ("example.org", "/en/2", "org/", "allow"),
        "x://notorg/": ("notorg", "/", None, "allow"),
        "http://shop.com?u=http://b.org/": ("shop.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given)], "page_id long, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert rows == dict(enumerate(given.values()))
    assert urls.judge_urls(pages.where("page_id < 0")).count() == 0


def test_a_template_with_mostly_blocked_urls_is_blocked(spark):
    rules = (urls.Rule("block", "a.com", "/win/1"), urls.Rule("allow", "a.com", "/news/1"))
    given = [f"http://a.com/{part}/{first}{i}" for part in ("win", "news") for first in (1, 2) for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    rows = urls.judge_urls(pages, rules).where("rule is null").select(F.split("path", "/")[1].alias("part"), "verdict").distinct().collect()
    assert {(r.part, r.verdict) for r in rows} == {("win", "block"), ("news", "allow")}


def test_hosts_and_rules_equal_a_plain_version(spark):
    rng = random.Random(7)
    parts = ["http", "://", "/", "?", "#", "Example.org", "com", "a.COM", "org", ".", "/es/", "/en/1", "/fr/", "/de/", "É", "\n", "x"]
    given = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)] + ["http://a.com/" + "".join(rng.choices(parts[3:], k=4)) for _ in range(400)]
    given += [None, "", "http://deep.com/" + "s/" * 20_000, given[0]]

    def judge(url):
        host = path = ""
        if url and "://" in url:
            rest = url[url.index("://") + 3 :]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host) :])[0]
            host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        return host, path, rule and rule.host + rule.path, rule and rule.verdict

    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(given)], "page_id long, url string, host string, n int").repartition(3)
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(found) == len(given)
    for i, url in enumerate(given):
        *expected, verdict = judge(url)
        assert list(found[i])[1:4] == expected and (verdict is None or found[i].verdict == verdict), url


def test_titles_in_paths_share_a_template(spark):
    """The hot host has pages with wordy names that no rule decides; those with a year in front were decided."""
    rng = random.Random(3)
    title = lambda: "-".join(rng.choices(["red", "river", "stone", "quiet", "map", "seven", "tall"], k=6))
    given = [f"http://a.com/{part}/{first}{title()}" for part in ("spam", "news") for first in ("x-", "") for _ in range(200)]
    rules = (urls.Rule("block", "a.com", "/spam/x-"), urls.Rule("allow", "a.com", "/news/x-"))
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    open_ones = urls.judge_urls(pages, rules).where("rule is null")
    assert {(r.path.split("/")[1], r.verdict) for r in open_ones.collect()} == {("spam", "block"), ("news", "allow")}


def test_similar_siblings_are_merged(spark):
    """Each section alone has too few blocked pages to tell; together they do."""
    sections = [(f"bad{i}", 3, 0) for i in range(8)] + [(f"good{i}", 0, 30) for i in range(4)]
    paths = [("a.com", [name], blocked + fine, blocked + fine, blocked) for name, blocked, fine in sections]
    frame = spark.createDataFrame(paths, "host string, head array<string>, urls long, n long, blocked long")
    tree = urls.with_templates(frame, 2, 100)
    purity = {r.node: r.purity for r in urls.template_purity(tree, 2, 5.0, 2.0).collect()}
    assert len(purity) == 12
    assert all((share > 0.8) == node.startswith("/bad") for node, share in purity.items())


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_strict_spans_equal_the_plain_patterns():
    # Made-up contact data in random company.
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "x@y.zz", "_", "4539 1488 0343 6467", "1.2.3.4", "256", ".", "+1 (555) 010-9999", " ", "-", "7", "+", "é", "4111111111111111", "0", "(", "192.168.0.1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = []
        for kind, pattern in STRICT.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 12 <= len(digits) <= 19 and personal.luhn_valid(digits), "phone": 9 <= len(digits) <= 15}[kind]
                if fits:
                    expected.append((m.start(), personal.KINDS.index(kind), m.end()))
        assert personal.strict_spans(text)[0] == sorted(expected), text


def test_labelers_add_spans_and_masks_hide_them(spark):
    # Made-up secrets, card numbers, mostly without a valid check digit, and other long numbers.
    texts = [f'ok token = "{i:02d}ab34cd56ef78ab90cd12ef34ab56cd78" end' for i in range(30)] + [f"card 45391488034364{i:02d} paid" for i in range(30)] + [None, "", "nothing"]
    numbers = [f"sum of {n} items" for n in range(4539148803436400, 4539148803436440) if not personal.luhn_valid(str(n))]
    texts += [*numbers, "sum of 4539 1488 0343 6400 items"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find_personal_data(docs).join(docs, "doc_id")
    rows = {r.doc_id: r.masked for r in found.collect()}
    assert rows[3] == 'ok token = "<SECRET>" end' and rows[40] == "card <CARD> paid" and [rows[i] for i in (60, 61, 62)] == ["", "", "nothing"]
    assert [rows[i] for i in range(63, 63 + len(numbers))] == numbers and rows[len(texts) - 1] == "sum of <CARD> items"


def test_tokens_that_begin_with_digits_are_masked_whole(spark):
    # Made-up secrets: some begin with a long number, one of them with a valid card number.
    tokens = [f"{i:02d}ab34cd56ef78ab90cd12ef34ab56cd78" for i in range(30)] + ["186661156f3fab90cd12ef34ab56cd78", "4539148803436467ef3fab90cd12ef34"]
    docs = spark.createDataFrame([(i, f'ok token = "{t}" end') for i, t in enumerate(tokens)], "doc_id long, text string")
    found = personal.find_personal_data(docs).select("doc_id", "masked")
    rows = {r.doc_id: r.masked for r in found.collect()}
    assert {rows[i] for i in range(31)} == {'ok token = "<SECRET>" end'} and rows[31] == 'ok token = "<CARD>" end'


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav>Home</nav>", ""),
        ("<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One,\n two.<br>three<p><b>Four</b>.</article><div class='comments'><p>Nice post, thanks a lot!</div><footer>&copy;</footer>", "A & B\nOne, two. three\nFour."),
        ("<div id=main><p>Long text, with commas, and more.</p><p>Ok.</p></div><div class='ad'>Buy!</div><script>var a='<p>x</p>';</script>", "Long text, with commas, and more.\nOk."),
        ("<article><p>Cut off in a tag.</p><p cla", "Cut off in a tag."),
        ("<div class='content has-sidebar'><article><p>One, two.</article></div><div class='sidebar'>More</div>", "One, two."),
        ("<form id=page class=menu><nav>Home</nav><article><p>One, two.</article><ol class='comment-list'><li><article>Nice, thanks.</article></ol></form>", "One, two."),
        ("<form><div class=menu>Home</div><div><p>A long enough paragraph, with commas, that is the only prose of the page.</div></form>", "A long enough paragraph, with commas, that is the only prose of the page."),
        ("<div class='cookie-notice'><p>We use cookies, as all pages do, to remember what you have chosen here.</div>", ""),
        ("<article><h1>Title</h1><section>" + 9 * "<p>A paragraph, with commas, and more.</p>" + "</section><section><h2>Next</h2><p>A paragraph, with commas, and more.</p><p>Ok</section></article>", "Title\n" + 9 * "A paragraph, with commas, and more.\n" + "Next\nA paragraph, with commas, and more.\nOk"),
        ("<ul><li>Home</ul><div><h1>Title</h1><section>" + 9 * "<p>A paragraph, with commas, and more.</p>" + "</section><section><h2>Next</h2><p>A paragraph, with commas, and more.</p></section></div>", "Title\n" + 9 * "A paragraph, with commas, and more.\n" + "Next\nA paragraph, with commas, and more."),
        ("<article><ul><li>a<li>b</ul><!-- <p>no</p> --><form>Mail: <input></form></article>", "a\nb"),
    ],
)
def test_page_texts(page, text):
    assert html.main_text(page) == text


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, None, "<p>é</p>")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in html.extract_texts(pages).collect()) == [("", 0), ("é", 1)]


def test_thousands_of_spans_are_masked_at_once(spark):
    # Made-up addresses.
    text = " ".join(f"a{i}@example.com and (at) b{i} [at] example [dot] com," for i in range(8000))
    start = time.process_time()
    spans = personal.spans_in(text, {})
    assert personal.masked(text, spans).count("<EMAIL>") == 8000 and time.process_time() - start < 2
    long_name = "x" * 200 + " (at) example.com"
    docs = spark.createDataFrame([(1, f"Write to {long_name}."), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.masked for r in personal.find_personal_data(docs).collect()} == {1: "Write to <EMAIL>.", 2: ""}


PROSE = "<p>" + "A long sentence, with words and signs, that tells a story about rivers. " * 3 + "</p>"


def test_reader_comments_are_no_article():
    comment = f'<li class="comment"><article class="comment-body">{PROSE.replace("rivers", "trolls") * 4}</article></li>'
    page = f'<body><div class="entry-content">{PROSE * 2}</div><ol class="comment-list">{comment}</ol></body>'
    assert html.main_text(page).count("rivers") == 6 and "trolls" not in html.main_text(page)
    alone = f'<body><div>{PROSE * 2}</div><article class="comment">{PROSE.replace("rivers", "trolls") * 4}</article></body>'
    assert "rivers" in html.main_text(alone) and "trolls" not in html.main_text(alone)


def test_an_article_keeps_its_own_header():
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{PROSE}</article>"
    assert html.main_text(page).splitlines()[0] == "Title"


@pytest.mark.parametrize("tag", ["div", "b", "li", "blockquote", 'div class="menu"'])
def test_deep_nesting_takes_no_longer_than_its_length(tag):
    start = time.process_time()
    html.main_text(f"<{tag}>word. " * 20_000 + "</i></p>" * 20_000)
    assert time.process_time() - start < 2


def test_pages_with_clashing_columns_and_without_rows(spark):
    page = f"<article>{PROSE}</article>"
    pages = spark.createDataFrame([(1, "u", page, 5, "t"), (1, "u", page, 5, "t"), (None, None, None, None, None)], "page_id long, url string, html string, n_chars int, text string")
    found = html.extract_texts(pages).collect()
    assert sorted(r.n_chars for r in found) == [0, len(found[0].text or found[1].text), len(found[1].text or found[0].text)]
    assert html.extract_texts(pages.limit(0)).count() == 0
