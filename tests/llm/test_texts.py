"""Text operators on small rows, and held-out accuracy of the trained ones.

All texts, tokens and passwords here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
from pathlib import Path

import pyarrow as pa
import pytest
from ratecast.llm import bpe, contamination, dom, language, licences, main_text, quality, queries, repeated_lines, secret_scan


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id bigint, text string, spans string, score double")


ODD = [None, "", " ", "\n\n", "é", "漢字😀", "<|endoftext|> a<|endoftext|>", "x\x00\x1cy\x85z ½²", "a" * 3000, "don't  stop\n\n  now"]


def test_tokens_equal_those_of_the_tokenizers_library(spark, medium_dir):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    reference = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aaab  \t\n'stlmé漢😀0١½.,!-_", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").limit(200).collect()]
    for row in bpe.encode_decode(docs(spark, texts), path).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_leaks_equal_those_of_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(n)]
    items = [text(n) for n in (1, 4, 6, 12, 25, 40, 80, 200)]
    found = []
    for n in (0, 5, 300, 4000):
        for item in items:
            part = list(item)
            if len(part) > 30:
                part[rng.randrange(len(part))] = "changed"
            found.append(" ".join([*text(n), *part, *text(n)]))
    got = contamination.leaks(
        docs(spark, [None, "", *found]), spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")], "item_id bigint, text string")
    )
    grams = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want = set()
    for at, document in enumerate(found, 2):
        held = {n: grams(document.split(), n) for n in (1, 4, 5)}
        for i, item in enumerate(items):
            n = min(5, len(item))
            if 100 * len(grams(item, n) & held[n]) >= 80 * len(grams(item, n)):
                want.add((at, i))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 20


def test_leaks_of_a_single_short_item(spark):
    item = "five words make one shingle"
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    for texts in ([item], [f"{item} and more", item, f"before {item}", item]):
        got = contamination.leaks(docs(spark, texts).coalesce(1), items).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(i, 7) for i in range(len(texts))]


def test_leaks_of_items_shorter_than_a_shingle(spark):
    items = spark.createDataFrame([(1, "Four words stand here."), (2, "single"), (3, "...")], "item_id int, text string")
    texts = ["before four words stand here after", "four words stand", "a single one", "here four words stand", None]
    got = contamination.leaks(docs(spark, texts), items)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1.0), (2, 2, 1.0)] and dict(got.dtypes)["item_id"] == "int"


def test_secrets_equal_those_of_plain_expressions(spark):
    body = "Ab3" * 10
    checked = f"ghp_{body}{secret_scan.checksum(body)}"
    texts = [None, "", 'password = "abcdefghijkl"', "token=secret=abcdefghijklm", "İ API_KEY:xyz api-key: abcdefghijklmn", "toKen: short token: longenough1234",
             "AKIAABCDEFGHIJKLMN AKIAABC", "deadbeefdeadbeef0 deadbeef", checked, checked[:-1] + "!", "secret: deadbeefdeadbeef"]
    assign = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in secret_scan.scan(docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base = [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in row.spans if s.kind not in ("github", "npm")]
        assert base == sorted(want)
        assert [s.kind for s in row.spans if s.kind in ("github", "npm")] == (["github"] if row.doc_id == 8 else [])


def test_repeated_passages_stay_once(spark):
    passage = "p1\np2\np3\np4"
    texts = [f"a\n{passage}\nb", f"c\nd\n{passage}", "p1\np2", None, "", f"{passage}\nx\n{passage}", " p1 \np2\np3"]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "c\nd", 2: "p1\np2", 3: None, 4: "", 5: "x", 6: ""}


def test_repeated_passages_of_few_lines(spark):
    sentences = [f"Sentence {i} is told in as many as ten words." for i in range(6)]
    passage = " ".join(sentences)
    texts = [passage, f"Before. {passage} After.\nEnd", passage, "short\ntext", "short \ntext", f"{' '.join(sentences[:3])}\n{' '.join(sentences[3:])}\nb", " ".join(sentences[:4])]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: passage, 1: "Before. After.\nEnd", 2: "", 3: texts[3], 4: "", 5: "b", 6: texts[6]}


def test_first_of_overlapping_windows_stays(spark):
    texts = ["x\nx\nx\nx", "a\nb\nc\na\nb\nc\na\nb", "x\nx\nx\ny"]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: "x\nx\nx", 1: "a\nb\nc", 2: "y"}


def test_licences_in_other_spelling(spark):
    zero = (
        "Copyright (c) 2020 Somebody\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES "
        "OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
        "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    )
    holders = "Copyright (c) 2020 " + ", ".join(f"Holder Number {i} of Some Place" for i in range(30))
    texts = [zero, zero.lower().replace(",", ""), zero + " more", "text\nreleased under the MIT Licence\n", None, "", zero.replace("Copyright (c) 2020 Somebody", holders)]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.licences(docs(spark, texts)).collect()}
    assert got == {0: ("0BSD", []), 1: ("0BSD", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: ("0BSD", [])}


def test_licences_with_other_line_breaks(spark):
    excerpt = (
        "Copyright (c) 2020 Somebody\n\nThis license grants you a perpetual, worldwide, royalty-free copyright license to reproduce, prepare derivative works of, "
        "and distribute the work, provided that (a) You give a copy of it; (b) You mark changes; and (c) You must retain all copyright, patent and trademark notices."
    )
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "Artistic": "Artistic-1.0-Perl", "GFDL-1.3": "GFDL-1.3", "CC0-1.0": "CC0-1.0"}
    whole = [(licence, (folder / name).read_text()) for name, licence in names.items() if (folder / name).exists()]
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(part.split()), width, break_long_words=False) for part in text.split("\n\n"))
    widths = (20, 33, 60, 75, 90, 120)
    texts = [excerpt, excerpt.replace("2020 Somebody", "2021 Another"), *(wrap(excerpt, w) for w in widths)]
    rows = licences.licences(docs(spark, [*texts, excerpt.replace("(c) You must retain", "(c) You may drop")])).collect()
    digests = {r.doc_id: r.text_digest for r in rows}
    other = digests.pop(len(texts))
    assert len(set(digests.values())) == 1 and other not in digests.values()
    wrapped = [(licence, wrap(text, w)) for licence, text in whole for w in widths]
    got = {r.doc_id: r.licence for r in licences.licences(docs(spark, [text for _, text in wrapped])).collect()}
    assert got == {i: licence for i, (licence, _) in enumerate(wrapped)}


def test_languages_of_held_out_documents(spark, medium_dir):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, medium_dir).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.97 * len(rows) > 100
    assert [language.has_letter(t) for t in (None, "", "12 _!", "½ ² ①", "٣", "²é", "漢")] == [False] * 5 + [True] * 2
    got = language.identify(docs(spark, [None, "", "12 !", "abc"]), None).collect()
    assert {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}


def test_documents_of_unclear_language_go(spark):
    network = language.ByteNetwork(["de", "en", "fr"])
    network.out[:] = 0  # made-up odds: a third for each language, whatever the text
    texts = docs(spark, ["A text.", None, "12 !"])
    kept = lambda least: [r.doc_id for r in language.keep_identified(texts, network, least).collect()]
    assert kept(0.3) == [0] and kept(0.5) == []
    network.out_bias[1] = 2
    assert kept(0.5) == [0]


def test_quality_of_held_out_documents(spark, medium_dir):
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, medium_dir).collect() if r.held_out and r.doc_id in label]
    assert sum(r.predicted == label[r.doc_id] for r in rows) >= 0.95 * len(rows) > 50
    assert [r.score for r in quality.score(docs(spark, ["a", None]), None).collect()] == [0.5, 0.5]


def test_quotes_in_tags():
    """A quote encloses a value only right after the equals sign; an open one ends with its tag."""
    text = lambda html: [t.strip() for b in dom.parse(html) for _, t in b.pieces if t.strip()]
    assert text("<p data-a=it's>One.</p><p>They don't go.</p>") == ["One.", "They don't go."]
    assert text("""<p title="a > b" id='c>d'>One.</p><p a=b"c'd e=f=g>Two.<p 'x>Three.<p a= "y>">Four.""") == ["One.", "Two.", "Three.", "Four."]
    assert text('<p a="open>Five.</p><p>Six.') == ["Five.", "Six."]


def test_main_text_without_the_rest(spark):
    body = "<p>" + "</p><p>".join(f"Sentence {i} of the story, told at length &amp; with care." for i in range(6)) + "</p>"
    page = (
        f'<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
        f'<article><h1>Head</h1>{body}</article><div class="comments"><p>Nice story, thank you.</p></div><footer>&copy; me</footer>'
    )
    pages = spark.createDataFrame([(0, "u", page, "x"), (1, None, None, "x"), (2, "u", "", "x")], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    story = " ".join(f"Sentence {i} of the story, told at length & with care." for i in range(6))
    assert got == {0: f"Head {story}", 1: "", 2: ""}
