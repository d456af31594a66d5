"""All pages and hosts in these tests are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from starledger import Star
from starledger.llm import html_blocks, html_text
from starledger.llm.html_blocks import TAGS, cut_page
from starledger.llm.html_text import extract_main_text
from starledger.llm.queries import page_texts
from starledger.llm.suffix_array import find_shared_substrings, build_suffix_array
from tests.llm.corpus import generate_text, load_sample_rows, with_conflicting_columns
from tests.support import get_data_folder, create_df, keyed, get_executed_plan, values

PAGES_SCHEMA = "page_id long, url string, html string"


def build_non_semantic_page(paragraphs: list[str], ad_id: int) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    menu = "".join(f"<li>{word}" for word in generate_text(1, 6).split())
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<ul>{menu}</ul><div>{generate_text(10 + ad_id, 9)}</div><div>{body}</div><div>{generate_text(2, 30)} {ad_id}</div>"


@pytest.mark.parametrize("depth", [1, 3, 8, 500])
def test_suffix_array_sorts_and_groups_suffixes_up_to_depth(depth):
    tokens = random.Random(depth).choices([5, 6, 7], k=300)
    suffix_array, intervals = build_suffix_array(np.array(tokens), depth)
    suffixes = [tuple(tokens[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(range(300)) and suffixes == sorted(suffixes)
    assert [suffixes[start] for start in intervals[:-1]] == sorted(set(suffixes))


def test_shared_substrings_count_distinct_pages_and_respect_page_boundaries():
    pages = [random.Random(seed).choices([1, 2, 3], k=seed * 3) for seed in range(12)]
    ngrams_per_page = [
        {tuple(page[start : start + 4]) for start in range(len(page) - 3)}
        for page in pages
    ]
    tokens = np.concatenate(pages)
    actual = zip(
        *find_shared_substrings(
            tokens, np.cumsum([0, *map(len, pages)]), 4, least_pages=3
        )
    )
    counts = Counter(ngram for page_ngrams in ngrams_per_page for ngram in page_ngrams)
    expected = [(ngram, count) for ngram, count in counts.items() if count >= 3]
    assert sorted(
        (tuple(tokens[start : start + 4]), count) for start, count in actual
    ) == sorted(expected)


def test_repetition_alone_removes_template_and_rotating_ads_but_keeps_reposted_articles(
    spark,
):
    articles = [
        [generate_text(100 + page_id, 40), "Yes.", generate_text(200 + page_id, 15)]
        for page_id in range(20)
    ]
    articles += [articles[0], articles[0], [articles[1][0], generate_text(3, 20)]]
    rows = [
        (
            page_id,
            f"https://a.example/{page_id}",
            build_non_semantic_page(paragraphs, page_id % 5),
        )
        for page_id, paragraphs in enumerate(articles)
    ]
    actual = keyed(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows)),
        "page_id",
        "text",
        "n_declared_blocks",
    )
    assert actual == {
        page_id: ("\n\n".join(paragraphs), 0)
        for page_id, paragraphs in enumerate(articles)
    }


@pytest.mark.parametrize("bytes_per_part", [50, 1000, 100_000])
def test_large_host_uses_exact_counts_for_any_part_size(
    spark, as_on_a_cluster, bytes_per_part
):
    # Of 300 pages, 30 share one ad and 29 share another; all other ads are unique.
    ad_ids = [0] * 30 + [1] * 29 + list(range(2, 243))
    rows = [
        (
            page_id,
            f"//A.example/{page_id}",
            build_non_semantic_page([generate_text(500 + page_id, 40)], ad_id),
        )
        for page_id, ad_id in enumerate(ad_ids)
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows)
    result_df = extract_main_text(
        pages_df, min_share=0.1, bytes_per_part=bytes_per_part
    )
    texts = keyed(result_df, "page_id", "text")
    assert [
        generate_text(10 + ad_id, 9) in texts[page_id]
        for page_id, ad_id in enumerate(ad_ids)
    ] == [ad_id != 0 for ad_id in ad_ids]
    assert texts == keyed(extract_main_text(pages_df, min_share=0.1), "page_id", "text")
    assert (
        get_executed_plan(result_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize(
    "size, bytes_per_part", [(20, 1 << 20), (400, 1 << 20), (400, 20_000), (400, 50)]
)
def test_removes_ad_repeated_on_two_pages_for_any_host_size(
    spark, as_on_a_cluster, size, bytes_per_part
):
    ad_ids = [0, 0, 1, 1, 1, *range(2, size - 3)]
    articles = [generate_text(500 + page_id, 40) for page_id in range(size)]
    rows = [
        (page_id, "//a.example", build_non_semantic_page([articles[page_id]], ad_id))
        for page_id, ad_id in enumerate(ad_ids)
    ]
    # Pages from another host must not affect the counts.
    rows += [
        (
            -page_id,
            "//b.example",
            build_non_semantic_page([generate_text(1000 + page_id, 40)], page_id + 1),
        )
        for page_id in range(1, 9)
    ]
    texts = keyed(
        extract_main_text(
            create_df(spark, PAGES_SCHEMA, rows), bytes_per_part=bytes_per_part
        ),
        "page_id",
        "text",
    )
    expected = [
        text if ad_id < 2 else f"{generate_text(10 + ad_id, 9)}\n\n{text}"
        for text, ad_id in zip(articles, ad_ids)
    ]
    assert [texts[page_id] for page_id in range(size)] == expected


@pytest.mark.parametrize("bytes_per_part", [50, 5000, 1 << 20])
def test_article_elements_count_toward_teaser_and_template_detection_across_parts(
    spark, bytes_per_part
):
    articles = [generate_text(500 + page_id, 40) for page_id in range(150)]
    teasers = [" ".join(article.split()[9:17]) for article in articles[-10:]] + [
        ""
    ] * 140
    rows = [
        (
            page_id,
            "//a.example",
            f"<article><p>{article}<div>{generate_text(1, 30)}</article><div>{teaser}</div>",
        )
        for page_id, (article, teaser) in enumerate(zip(articles, teasers))
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [*rows, (-1, "//a.example", None), (-2, "//a.example", "short")],
    )
    actual = keyed(
        extract_main_text(pages_df, bytes_per_part=bytes_per_part),
        "page_id",
        "text",
        "n_repeated_blocks",
    )
    expected = {
        page_id: (article, 2 if teasers[page_id] else 1)
        for page_id, article in enumerate(articles)
    }
    assert actual == {**expected, -1: ("", 0), -2: ("short", 0)}


def extract_texts_by_host(
    spark, pages_by_host: dict[str, list[str]]
) -> dict[str, list[str]]:
    """Run the `page_texts` query and return the extracted texts grouped by host."""
    rows = [
        (page_id, f"//{host}.example", page)
        for host, pages in pages_by_host.items()
        for page_id, page in enumerate(pages)
    ]
    result_rows = values(
        page_texts(spark, Star(spark, pages=create_df(spark, PAGES_SCHEMA, rows))),
        "url",
        "page_id",
        "text",
    )
    return {
        host: [text for url, _, text in result_rows if url == f"//{host}.example"]
        for host in pages_by_host
    }


def test_removes_template_notice_even_inside_article_unless_it_is_main_content(spark):
    notice = generate_text(1, 12)
    articles = [generate_text(page_id + 2, 30) for page_id in range(5)]
    layouts = {
        "boxed": "<article><p>{0}<div>{1}</div></article>",
        "undeclared": "<div><p>{1}<p>{0}<p>{1}</div>",
        "flat": "<div>{1} {1} {1}</div><div>{0}</div><div>{1}</div>",
    }
    pages_by_host = {
        name: [layout.format(article, notice) for article in articles]
        for name, layout in layouts.items()
    }
    pages_by_host["reposted"] = [f"<article><p>{notice}</article>"] * 5
    pages_by_host["quoted"] = [
        f"<article><p>{article}<p>{notice}</article>" for article in articles
    ]
    expected = {
        "reposted": [notice] * 5,
        "quoted": [f"{article}\n\n{notice}" for article in articles],
    }
    assert extract_texts_by_host(spark, pages_by_host) == {
        **dict.fromkeys(layouts, articles),
        **expected,
    }


def test_near_duplicate_articles_keep_full_text_for_any_host_size(spark):
    versions = [
        [
            generate_text(i if i % 3 or not i else 20 * version + i, 40)
            for i in range(10)
        ]
        for version in range(1, 5)
    ]
    pages_by_host = {
        f"{tag}{num_other_pages}": [
            f"<{tag}><p>{'<p>'.join(paragraphs)}</{tag}><div>{generate_text(0, 9)[::-1]}</div>"
            for paragraphs in articles
        ]
        for tag in ("article", "div")
        for num_other_pages in (0, 3, 300)
        for articles in [
            versions
            + [
                [generate_text(1000 + page_id, 40)]
                for page_id in range(num_other_pages)
            ]
        ]
    }
    assert all(
        texts[:4] == list(map("\n\n".join, versions))
        for texts in extract_texts_by_host(spark, pages_by_host).values()
    )


def test_markup_rules_preserve_main_content_on_single_page_hosts(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    short_text = generate_text(3, 15)
    long_text = generate_text(4, 300)
    body = f"<p>{first}</p><p>{second}</p>"
    pages = [
        f'<div class="content-sidebar-wrap"><article>{body}</article><div class="sidebar">{short_text}</div></div>',
        f'<div>{short_text}</div><div class="sidebar-wrap"><main>{body}</main></div>',
        f"<body><form><article>{body}</article></form>",
        f"<form><div>{body}</div><footer>{short_text}</footer></form>",
        f'<article class="post comments-open">{body}</article>',
        f'<a name="top"><div>{body}</div>',
        f'<a href="/"><div>{body}</div>',
        f"<nav><a href=/>Home</a><div>{body}</div>",
        f'<article><section id="market-share"><p>{first}</section><h2 id="related-work">{second}</h2></article>',
        f'<div class="post">{body}</div><article><p>{short_text}</p></article>',
        f"<article>{body}</article><aside><article><p>{long_text}</article></aside>",
        f'<div>{body}</div><ol class="commentlist"><li><article><p>{long_text}</article></ol>',
        f'<article>{body}<div id="disqus_thread">{long_text}</div><div class="share-buttons">{short_text}</div></article>',
        f"<header>{short_text}</header><div><header><h1>{first}</h1></header><p>{second}<p class=ad>{short_text}</div>",
    ]
    pages_by_host = {f"site{i}": [page] for i, page in enumerate(pages)}
    pages_by_host["bare"] = [
        f'<nav>{short_text}</nav><article></article><div id="comments">{long_text}</div>'
    ]
    assert extract_texts_by_host(spark, pages_by_host) == {
        **dict.fromkeys(pages_by_host, [f"{first}\n\n{second}"]),
        "bare": [""],
    }


def test_removes_boilerplate_by_markup_on_single_page_host_and_keeps_edge_case_rows(
    spark,
):
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>x="</p>"</script><body class="has-sidebar">
        <header>Site</header><nav><a href=/>Home</a></nav><div id="cookieNotice">Cookies</div><p class=ad>Buy
        <article><header><h1>Fish &amp; chips</h1></header><p>One  <b>t</b>wo<br>three&#33;<!-- no --><p hidden>no
        <p>&lt;four&gt;\n\tfive<form>Mail<input></form><section class="comments"><article>First!</article></section>
        </article><div>Elsewhere</div><aside>More</aside><footer>Legal</footer>"""
    long_text = generate_text(1, 60_000)
    rows = [
        (1, "http://a.example", page),
        (2, None, None),
        (3, "", ""),
        (None, "x", "plain"),
        (5, "y", long_text),
    ]
    rows += [(6, "z", "<p>twice</p>")] * 2
    assert values(
        extract_main_text(
            with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
        ),
        "page_id",
        "text",
    ) == [
        (1, "Fish & chips\n\nOne two three!\n\n<four> five"),
        *[
            (2, ""),
            (3, ""),
            (5, long_text),
            (6, "twice"),
            (6, "twice"),
            (None, "plain"),
        ],
    ]
    assert values(extract_main_text(create_df(spark, PAGES_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "broken",
    [
        "<![oops]>",
        "</div></p>",
        "<div>" * 20_000,
        "<p a c='>' b= />",
        f"&#{'9' * 5000};<p>",
    ],
    ids=len,
)
def test_text_after_malformed_markup_is_preserved(broken):
    assert [
        segment.text
        for segment in cut_page(f"{broken}text").pieces
        if segment.element != TAGS
    ][-1] == "text"


def extract_article_text(page: str) -> str:
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in load_sample_rows("pages")
    }
    actual = keyed(
        page_texts(spark, get_data_folder("sf0.01")), "page_id", "text", "n_chars"
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_repetition_removes_boilerplate_from_sample_pages_without_semantic_markup(
    spark,
):
    sample_rows = load_sample_rows("pages", "sf0.1")
    non_semantic_pages = (
        re.sub(r'</?a\b[^>]*>| class="ad"', "", row["html"]) for row in sample_rows
    )
    non_semantic_pages = (
        re.sub(r"(</?)(?:nav|article|footer)>", r"\1div>", page)
        for page in non_semantic_pages
    )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [{**row, "html": page} for row, page in zip(sample_rows, non_semantic_pages)],
    )
    rows_by_id = keyed(page_texts(spark, Star(spark, pages=pages_df)), "page_id")
    expected_counts = [
        Counter(extract_article_text(row["html"]).split()) for row in sample_rows
    ]
    actual_counts = [
        Counter(rows_by_id[row["page_id"]].text.split()) for row in sample_rows
    ]
    true_positives = sum(
        (expected & actual).total()
        for expected, actual in zip(expected_counts, actual_counts)
    )
    assert not any(row.n_declared_blocks for row in rows_by_id.values())
    assert true_positives > 0.99 * sum(
        map(Counter.total, expected_counts)
    ) and true_positives > 0.97 * sum(map(Counter.total, actual_counts))


def test_bucket_count_is_bounded_for_host_with_small_pages(spark, monkeypatch):
    captured_dfs = []
    original_answered = html_text.answered
    monkeypatch.setattr(
        html_text,
        "answered",
        lambda df: captured_dfs.append(df) or original_answered(df),
    )
    monkeypatch.setattr(html_text, "PAGES_PER_PART", 10)
    monkeypatch.setattr(html_text, "ENOUGH_BUCKETS", 2)
    articles = {page_id: generate_text(page_id, 40) for page_id in range(1, 121)}
    rows = [
        (page_id, "//a.example", f"<div>{generate_text(0, 12)}</div><p>{text}</p>")
        for page_id, text in articles.items()
    ]
    result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, rows))
    assert keyed(result_df, "page_id", "text") == articles
    assert max(df.count() for df in captured_dfs) == 12 * 2


def test_plain_tag_fast_path_matches_standard_parser(monkeypatch):
    rng = random.Random(1)
    tags = "a article b br div h1 li nav p P script style styled textarea title xmp".split()
    attributes = [
        "",
        "",
        "",
        ' class="ad"',
        ' class="a\nb" class="nav"',
        ' href=""',
        ' hidden=""',
        ' id="a>b"',
        "/",
    ]
    attributes += [
        ' class="&#97;d"',
        " class=ad",
        ' style="display: none" id="comments"',
        ' class="open',
    ]

    def generate_fragment() -> str:
        tag = rng.choice(tags)
        text = rng.choice(["one two", " ", "&amp;", "<", "<!--", "-->", '"'])
        return rng.choice([f"<{tag}{rng.choice(attributes)}>", f"</{tag}>", text])

    pages = ["".join(generate_fragment() for _ in range(30)) for _ in range(3000)]
    fast_path_results = list(map(cut_page, pages))
    for pattern_name in ("_PLAIN_START", "_PLAIN_END"):
        monkeypatch.setattr(html_blocks, pattern_name, re.compile("(?!)"))
    assert fast_path_results == list(map(cut_page, pages))
