"""Periodic runs, token alignment and page text against brute force, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carril.llm.page_text import extract_main_text
from carril.llm.periodic_runs import collapse_runs, find_runs, run_digests
from carril.llm.token_alignment import align_tokens, rate_links
from carril.llm.tokens import encoder, tokenizer_path

DOCS = "doc_id long, text string, runs string, row string, page int"  # some names clash with the operators' own


def _runs(words, least_length, periods):
    """Every maximal stretch whose words repeat at a distance, by trying all distances."""
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(s <= start and s + n >= start + length for s, n, p in found if period % p == 0)
            if end > start and length >= max(least_length, periods * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_suffix_trees_find_every_run():
    draw = random.Random(1)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(1, 50))]
        assert [tuple(run) for run in find_runs(np.array(words), 2, 2).tolist()] == _runs(words, 2, 2), words


def test_collapsed_runs(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "x " * 23, "x " * 24, "a\tb\n" * 700 + "c", "é 東 " * 20]
    for _ in range(80):
        words = [f"w{draw.randrange(draw.choice([3, 50]))}" for _ in range(draw.randint(60, 150))]
        start, period = draw.randrange(30), draw.randint(1, 12)
        end = draw.randint(start + 20, len(words))
        texts.append(" ".join(words[start + (i - start) % period] if start <= i < end else word for i, word in enumerate(words)))
    rows = [(k // 2 if k % 7 else None, text, "r", "x", k) for k, text in enumerate(texts)]  # repeated and missing ids
    found = run_digests(collapse_runs(spark.createDataFrame(rows, DOCS))).collect()
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = _runs(words, 24, 3)
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
                         hashlib.sha256(" ".join(word for k, word in enumerate(words) if k not in gone).encode()).hexdigest()))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert sum(row.n_runs for row in found) > 40


ALIGNED = [None, "", " ", "\n", "plain words, don't they?", "<|endoftext|> a </s><s>", "tabs\tand\r\nlines;\r\n", "▁ lost mark",
           "wide\xa0space　here", "東京 ñandú 😀", "  two  blanks ", "\x00\x01", "plain words again", "plain words, don't they?"]


def _aligned(text, first, second, first_bytes, second_bytes):
    """Token counts, groups and linked pairs, by comparing the byte ranges of all tokens."""
    said = f" {text}".encode()
    a, b = first.encode(f" {text}", add_special_tokens=False).ids if text else [], second.encode(text or "")
    if not text or b"".join(first_bytes[k] for k in a) != said or b"".join(second_bytes[k] for k in b) != said:
        return 0, 0, "", []
    spans = []
    for ids, table in ((a, first_bytes), (b, second_bytes)):
        ends = np.cumsum([len(table[k]) for k in ids]).tolist()
        spans.append(list(zip(ids, [0, *ends[:-1]], ends, strict=True)))
    shared = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = ["|".join(",".join(str(k) for k, _, end in side if low < end <= high) for side in spans)
              for low, high in zip([0, *shared[:-1]], shared, strict=True)]
    return len(a), len(b), ";".join(groups), [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if max(s, t) < min(e, f)]


@pytest.mark.parametrize("most_common", [0, 3, 1000])
def test_token_alignment(spark, most_common):
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = [(k % 12 or None, text, "r", "x", k) for k, text in enumerate(ALIGNED)]
    tables = [encoder(path, plain=True).token_bytes() for path in paths]
    found = rate_links(align_tokens(spark.createDataFrame(rows, DOCS), *paths), len(tables[1]), most_common).collect()
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    aligned = [_aligned(text, first, second, *tables) for text in ALIGNED]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = [(doc, n_a, n_b, groups.count(";") + bool(groups), len(links), groups,
                 sum(counts[pair] == most[pair[0]] for pair in links), sum(counts[pair] for pair in links))
                for (doc, *_), (n_a, n_b, groups, links) in zip(rows, aligned, strict=True)]
    assert Counter(map(tuple, found)) == Counter(expected)


def _page(main, extra=""):
    return (f'<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar"><nav><ul><li>Home</ul></nav>'
            f'<div class="site-header">Site</div>{main}<aside>More</aside>{extra}<footer>&copy; us</footer>')


PAGES = {
    # an article with missing end tags, references, inline markup and what doesn't belong to it
    _page('<article><h1>A &amp; B</h1><p><b>One</b>two&nbsp; three<br>four<p>five<script>x<y</script>six'
          '<form>Your mail</form><div class="ad-slot">Buy</div><section id="comments"><article>Nice!</article></section>'
          '</article>'): "A & B Onetwo three four fivesix",
    _page('<main><h2>Head</h2><div>body</div></main>', "<p>outside</p>"): "Head body",
    _page("<div>loose <i>text</i></div>", '<div role="dialog">We use cookies</div>'): "loose text",
    _page('<form id="all"><article>inside a form</article></form>'): "inside a form",
    _page("<nav><p>menu left open</nav><article><ul><li>a<li>b</ul>"): "a b",
    "": "", "no markup at all": "no markup at all", "<p>cut off <a href='x": "cut off", None: "",
}


def test_page_text_by_markup(spark):
    rows = [(k, None if k % 2 else f"https://h{k}.example.com/", html, "x", 1) for k, html in enumerate(PAGES)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string, page int"))
    assert {row.page_id: (row.text, row.n_chars) for row in found.collect()} == {
        k: (text, len(text)) for k, text in enumerate(PAGES.values())}


def test_template_text_goes_and_copied_articles_stay(spark):
    """A site repeats a greeting and share buttons on all pages; a third of its articles are copies."""
    draw = random.Random(3)
    rows, expected = [], {}
    for k in range(60):
        own = 0 if k % 3 == 0 else k
        words = [f"text{own}n{j}" for j in range(5 + own % 7)]
        article = "".join(f"<p>{word}</p>" for word in words)
        rows.append((k, "http://Site.example.com/a", f"<body><div>Welcome to our site</div><div class=c><h1>{own}</h1>{article}</div></body>"))
        expected[k] = " ".join([str(own), *words])
        shared = "<div class=x><span>Tell your friends</span></div>"
        rows.append((100 + k, "https://other.example.com", f"<article>{article}<div class=y>{shared}</div></article>"))
        expected[100 + k] = " ".join(words)
    draw.shuffle(rows)
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5))
    assert {row.page_id: row.text for row in found.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for rows in (run_digests(collapse_runs(docs)), rate_links(align_tokens(docs, *paths), 32000), extract_main_text(pages)):
        assert rows.count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    """Texts that name special tokens, alone, inside words and after white space."""
    import pyarrow as pa

    texts = ["<|endoftext|> hi", "a<|endoftext|>b <|startoftext|>\n<|endoftext|>", " <|endoftext|>", "x　<|endoftext|> y", "plain"]
    library = Tokenizer.from_file(tokenizer_path(name))
    for plain in (False, True):
        library.encode_special_tokens = plain
        ids, first = encoder(tokenizer_path(name), plain).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [
            library.encode(text, add_special_tokens=False).ids for text in texts]
