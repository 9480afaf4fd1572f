"""Merkle manifests, aligned tokenizers and page texts, against brute force. All rows are made up."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bandstand.llm import jobs, main_text, token_alignment
from bandstand.llm.common import tokenizer_file
from bandstand.session import WorkFolder

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, root int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_by_force(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_by_force(spark, height):  # with low blocks, trees have several levels of them
    sizes = {None: 1, "": 2, "a": 3, "b": 27, "c": 28, "é": 40}
    rows = [(None if i == 5 else i % 33, s, None, i, f"line\n{i}", 1) for s, n in sizes.items() for i in range(n)]
    rows += rows[-2:]  # equal rows are leaves of their own
    docs = spark.createDataFrame(rows, DOCS).repartition(4).withColumn("now", F.when(F.col("n_chars") != 7, F.col("text")))
    found = jobs.checked_manifest(docs, "now", height).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    trees = {s: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == s) for s in sizes}
    roots = {s: root_by_force([d for _, _, d in t]) for s, t in trees.items()}
    assert Counter((r.leaf, r.subroot) for r in found) == Counter((leaf(r), roots[r[1]]) for r in rows)
    assert {r.root for r in found} == {root_by_force(list(roots.values()))}
    changed = {leaf(r) for r in rows if r[3] == 7}
    assert all(r.verified == (r.folded_root == r.root) == (r.leaf not in changed) for r in found)


def test_manifest_of_nothing_and_of_one_row(spark):
    one = spark.createDataFrame([(None, None, None, None, None, None)], DOCS)
    assert jobs.checked_manifest(one.where("false")).count() == 0
    row = jobs.checked_manifest(one).first()
    assert row.root == row.subroot == row.leaf == digest("-----") and row.proof_sha256 == digest("") and row.verified


TEXTS = [
    None, "", " ", "a", "ends with a blank ", "two  blanks\n\nand lines\n x", "▁ is no blank", "日本語 テキスト، نص",
    "it's <|endoftext|> and </s> and <0x0A>", "tab\tand\x00zero\xa0", "é" * 300, "Words, words; internationally. " * 20, "x" * 3000,
]


def by_force(texts, byte_path, piece_path):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    a_model.encode_special_tokens = True
    pair, found = token_alignment.Pair(byte_path, piece_path), []
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        a_parts, b_parts = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            found.append(([], [], [], 0))
            continue
        a_owner, b_owner = [i for i, p in enumerate(a_parts) for _ in p], [i for i, p in enumerate(b_parts) for _ in p]
        links = sorted(set(zip(a_owner, b_owner)))
        cuts = [k for k in range(1, len(a_owner)) if a_owner[k] != a_owner[k - 1] and b_owner[k] != b_owner[k - 1]]
        groups = [
            "|".join(",".join(str(ids[t]) for t in sorted(set(owner[x:y]))) for ids, owner in ((a, a_owner), (b, b_owner)))
            for x, y in zip([0, *cuts], [*cuts, len(a_owner)])
        ]
        found.append((a, b, [(a[x], b[y]) for x, y in links], ";".join(groups)))
    counts = Counter(link for _, _, links, _ in found for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [
        (i, len(a), len(b), groups.count("|") if groups else 0, len(links), sum(counts[x] == best[x[1]] for x in links),
         sum(counts[x] for x in links), groups or "")
        for i, (a, b, links, groups) in enumerate(found)
    ]


@pytest.mark.parametrize("held", [0, 40, 4_000_000])
def test_alignment_by_force(spark, held):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pair int").repartition(3)
    with WorkFolder(spark, "test") as work:
        found = token_alignment.align_texts(docs, *paths, work, held_pairs=held).orderBy("doc_id").collect()
        assert token_alignment.align_texts(docs.where("false"), *paths, work).count() == 0
    assert [tuple(r) for r in found] == by_force(TEXTS, *paths)


ARTICLE = "<h1>Short.</h1><p><b>A long first paragraph, in which a good deal is said &amp; done.<br><p>Yes.<p>Another long paragraph&nbsp;that\n\ngoes on for a while.</p>"
WANTED = "Short.\n\nA long first paragraph, in which a good deal is said & done.\n\nYes.\n\nAnother long paragraph that goes on for a while."
AROUND = """<html><head><title>No title</title><style>p{}</style></head><body class="has-sidebar"><header><h1>The site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">A rather long name of a page about something</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does, and this long notice tells you so at length.</p></div>%s
<div id="comments"><article><p>A reader's long comment, which is no part of the article at all.</p></article></div>
<aside><p>Other things that you may want to read on this site, one after the other.</p></aside>
<form><p>Leave your address here and receive our letters for ever and ever.</p><input></form>
<script>var t = "</p><p>not a text</p>";</script><footer>&copy; The site and its owners, all rights reserved.</footer>"""


@pytest.mark.parametrize("page", [
    AROUND % f"<article>{ARTICLE}<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><div class='share'>Share this</div></article>",
    AROUND % f"<main><div>{ARTICLE}</div></main></body></html>",
    AROUND % f"<div class='menu-top'>x</div><div class=content>{ARTICLE}</div>",
    AROUND % f"<div class='ad'><b>An advert that is never closed<article>{ARTICLE}</article>",
    ARTICLE,
])
def test_main_text(page):
    assert main_text.main_text(page) == WANTED


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain text", 4: "<p", 5: "<!-- never closed", 6: "<nav>Home</nav>", 7: "</div></p>a</b> b<br/>c", 8: "<p>" * 3000 + "deep"}
    pages[9] = "<div>" * 3000 + "deep &lt;b&gt;" + "&#x110000; &notit;"
    df = spark.createDataFrame([(i, h, "kept", i) for i, h in pages.items()], "page_id int, html string, url string, text int")
    found = {r.page_id: r.text for r in main_text.extract(df).collect()}
    assert [found[i] for i in (1, 2, 3, 5, 6, 7, 8)] == ["", "", "plain text", "", "", "a b c", "deep"] and found[9].startswith("deep <b>")
    assert main_text.extract(df).columns == ["page_id", "url", "text"] and main_text.extract(df.where("false")).count() == 0
