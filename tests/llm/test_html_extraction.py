"""Tests for HTML extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_columns, table, with_clashing_columns
from tests.support.rows import collect_multiset, collect_rows
from wardbook.llm import queries
from wardbook.llm.html_extraction import extract_main_text, infer_wrappers
from wardbook.llm.html_tokens import parse_page
from wardbook.llm.wrappers import Term, format_wrapper, infer_wrapper

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP = st.recursive(
    st.sampled_from(["x", "y", ""]),
    lambda children: st.builds(
        "<{0}>{1}</{0}>".format,
        st.sampled_from(["div", "ul", "h2"]),
        st.lists(children).map("".join),
    ),
    max_leaves=14,
)

# The {title} and {body} placeholders hold the article; all others hold boilerplate.
SITE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}"
    "</h1></header><div class='share-bar'>{noise}</div>{body}<section id=comments>{comments}"
    "</section></article><aside><p>{noise}</aside></main><footer>{noise}</footer>",
    "classes": "<div class=cookieNotice>{noise}</div><div class='page has-sidebar'><div id=story>"
    "<h1>{title}</h1>{body}<div class=ad-slot>{noise}</div><form><p>Sign up</form></div>"
    "<div class=sidebar><p>{noise}</p></div></div>",
    "opaque": "<div class=a>{menu}</div><div class=b><h1>{title}</h1><div class=c>{body}"
    "<div class=d>All our pages end with this sentence.</div><ul>{menu}</ul></div>"
    "<div class=e>{comments}</div></div><div class=f>{noise}</div><div class=g>{legal}</div>",
    "tables": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><div>{noise}</div></table>"
    "<div>{legal}</div>",
    "layout": "<div class=header><h1>Site</h1></div><div class=content-sidebar-wrap>"
    "<article class='post comments-open'><div class=entry-header><h1>{title}</h1></div>{body}"
    "<div class=comments-header><h3>{noise}</h3></div><article><p>{noise}</article></article>"
    "<div class=sidebar>{legal}</div></div>",
}


def render_site_page(site, page_number):
    """Render a page from a site template and return its markup and expected article text."""

    def generate_text(section, word_count):
        return " ".join(prose((site, page_number, section), word_count))

    title = generate_text("title", 4)
    paragraphs = [generate_text(n, 25) for n in range(1 + page_number % 4)]
    comments = [generate_text(f"comment {n}", 30) for n in range(page_number % 5)]
    markup = SITE_TEMPLATES[site].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="".join(
            f"<li><a href=/{n}>{generate_text(-n, 2)}</a></li>"
            for n in range(2 + page_number % 3)
        ),
        comments="".join(f"<div><h4>Reader</h4><p>{text}</div>" for text in comments),
        noise=generate_text("noise", 12),
        legal="The same long terms of use. " * 15,
    )
    return markup, " ".join([title, *paragraphs])


def sample_of(markup):
    return [Term(depth, label) for depth, label, _ in parse_page(markup).tokens]


def nest_terms(terms):
    """Convert a flat list of terms into a tree of (term, children) pairs."""
    levels = [[]]
    for term in terms:
        levels[term.depth].append((term, children := []))
        levels[term.depth + 1 :] = [children]
    return levels[0]


def terms_match_blocks(terms, blocks):
    """Return whether the nested terms match the nested blocks, trying every possible alignment."""

    def match_group_once(members, positions):
        for term, children in members:
            candidates = [
                pos
                for pos in positions
                if pos < len(blocks) and blocks[pos][0].label == term.label
            ]
            next_positions = {
                pos + 1
                for pos in candidates
                if terms_match_blocks(children, blocks[pos][1])
            }
            positions = next_positions | positions if term.optional else next_positions
        return positions

    positions = {0}
    for group, members in groupby(terms, lambda node: node[0].group):
        positions = match_group_once(members := list(members), positions)
        while group and (
            new_positions := match_group_once(members, positions) - positions
        ):
            positions |= new_positions
    return len(blocks) in positions


def test_mismatches_become_slots_repeats_and_optionals(spark):
    pages = [
        "<h1>Books</h1><p>Ann</p><dl><dt>A<dd>1<dt>B<dd>2</dl>",
        "<h1>Books</h1><div>New!</div><p>Bo</p><dl><dt>C<dd>3<dt>D<dd>4<dt>E<dd>5</dl>",
        "<h1>Books</h1><p id=cy>Cy</p><dl><dt>F<dd>6</dl>",
    ]
    pages_df = table(
        spark, [(n, "//a.example", page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    wrapper = "<body><h1>#fixed</>(<div>#text</>)?<p>#text</><dl>(<dt>#text</><dd>#text</>)+</></>"
    assert collect_rows(infer_wrappers(pages_df)) == [("a.example", 3, wrapper)]


@pytest.mark.parametrize("length", [1, 6, 80])
def test_infers_repeated_and_optional_sections_of_any_length(length):
    record = "".join(f"<div class=f{n}>x</div>" for n in range(length))
    fields = [f"<div.f{n}>#text</>" for n in range(length)]
    repeated_wrapper, _ = infer_wrapper(
        sample_of(record * count) for count in (2, 4, 1)
    )
    assert format_wrapper(repeated_wrapper) == f"<body>({''.join(fields)})+</>"
    optional_wrapper, _ = infer_wrapper(
        map(sample_of, ["<p>x</p>", record + "<p>x</p>"])
    )
    assert (
        format_wrapper(optional_wrapper)
        == f"<body>({')?('.join(fields)})?<p>#text</></>"
    )


def test_wrapper_stays_small_for_randomly_ordered_blocks():
    rng = random.Random(0)
    blocks = ["<p>x", "<h2>x</h2>", "<ul><li>x</ul>", "<pre>x</pre>"]
    bodies = ("".join(rng.choices(blocks, k=rng.randrange(40))) for _ in range(500))
    assert len(infer_wrapper(map(sample_of, bodies))[0]) < 30


def test_aligns_thousands_of_siblings_with_random_classes():
    rng = random.Random(0)
    pages = [
        "".join(f"<p class=c{rng.randrange(1_000)}>x" for _ in range(3_000))
        for _ in "abcd"
    ]
    wrapper, alignments = infer_wrapper(map(sample_of, pages))
    assert [wrapper[idx][:2] for idx in alignments[3]] == [
        term[:2] for term in sample_of(pages[3])
    ]


@settings(max_examples=500)
@given(st.lists(st.lists(MARKUP, max_size=6).map("".join), min_size=2, max_size=6))
def test_merged_wrapper_matches_every_page_and_aligns_every_token(markups):
    halves = [[sample_of(markup) for markup in markups[offset::2]] for offset in (0, 1)]
    partials = [infer_wrapper(pages) for pages in halves]
    merged, index_maps = infer_wrapper(wrapper for wrapper, _ in partials)
    for pages, (wrapper, alignments), index_map in zip(halves, partials, index_maps):
        for page, alignment in zip(pages, alignments):
            assert terms_match_blocks(
                nest_terms(wrapper), nest_terms(page)
            ) and terms_match_blocks(nest_terms(merged), nest_terms(page))
            assert [merged[index_map[idx]][:2] for idx in alignment] == [
                token[:2] for token in page
            ]


def load_sample_pages(folder):
    """Yield the ID, URL, markup and expected article text of each sample page."""
    for page_id, url, markup in read_columns(folder, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        yield page_id, url, markup, " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_query_returns_article_text_for_each_sample_page(spark, folders):
    folder = folders["medium"]
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, _, text in load_sample_pages(folder)
    ]
    assert sorted(collect_rows(queries.page_texts(spark, folder))) == sorted(expected)


def test_extracts_sample_pages_without_semantic_tags_or_classes(spark, folders):
    pages = list(load_sample_pages(folders["medium"]))
    semantic_pattern = r'(nav|article|footer|div class="ad")>'
    rows = [
        (page_id, url, re.sub(semantic_pattern, "div>", markup))
        for page_id, url, markup, _ in pages
    ]
    extracted = collect_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert dict(extracted) == {page_id: text for page_id, *_, text in pages}


@pytest.mark.parametrize("url", ["https://{}.example/", "https://one-host.example/{}"])
def test_extracts_articles_with_or_without_semantic_markup(spark, url):
    pages = [
        (url.format(site), *render_site_page(site, n))
        for n in range(12)
        for site in SITE_TEMPLATES
    ]
    rows = [(n, page_url, markup) for n, (page_url, markup, _) in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy(
        "page_id"
    )
    assert collect_rows(extracted_df, "text") == [article for *_, article in pages]


def test_host_cohorts_merge_into_one_wrapper_unless_size_limit_is_exceeded(spark):
    pages = [render_site_page("opaque", n) for n in range(300)]
    pages_df = table(
        spark,
        [(n, "http://big.example", page[0]) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    assert collect_rows(infer_wrappers(pages_df, cohort_bytes=1), "n_pages") == [300]
    size_limits = {"cohort_bytes": 10_000, "max_wrapper_bytes": 100}
    page_counts = collect_rows(infer_wrappers(pages_df, **size_limits), "n_pages")
    assert len(page_counts) > 2 and sum(page_counts) == 300
    extracted_df = extract_main_text(pages_df, **size_limits).orderBy("page_id")
    assert collect_rows(extracted_df, "text") == [article for _, article in pages]


def extract_single_host_texts(spark, markups, **options):
    pages_df = table(
        spark,
        [(n, "http://big.example", page) for n, page in enumerate(markups)],
        PAGES_SCHEMA,
    )
    return collect_rows(
        extract_main_text(pages_df, **options).orderBy("page_id"), "text"
    )


@pytest.mark.parametrize(
    "padding", ["<script>{}</script>", "<style>{}</style>", "<img src='{}'>"]
)
def test_large_non_text_markup_does_not_affect_extraction(spark, padding):
    pages = [render_site_page("opaque", n) for n in range(40)]
    padded = [padding.format("x" * 300_000) + markup for markup, _ in pages]
    assert extract_single_host_texts(spark, padded) == [article for _, article in pages]


@pytest.mark.parametrize("cohort_bytes", [1, 20_000, 10**9])
def test_excludes_comments_despite_one_very_long_comment(spark, cohort_bytes):
    markups, articles = map(
        list, zip(*(render_site_page("opaque", n) for n in range(600)))
    )
    long_comment = " ".join(prose("rant", 200_000))
    markups[7] = markups[7].replace(
        "<h4>Reader</h4><p>", f"<h4>Reader</h4><p>{long_comment} ", 1
    )
    assert (
        extract_single_host_texts(spark, markups, cohort_bytes=cohort_bytes) == articles
    )


def test_extracts_full_article_at_any_nesting_depth(spark):
    def render_nested_page(depth, site, page_number):
        markup, article = render_site_page(site, page_number)
        return f"http://{site}-{depth}.example", "<div>" * depth + markup, article

    pages = [
        render_nested_page(depth, site, n)
        for depth in (47, 500, 3_000)
        for site in SITE_TEMPLATES
        for n in range(6)
    ]
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy(
        "page_id"
    )
    assert collect_rows(extracted_df, "text") == [article for *_, article in pages]


def test_rare_text_statistics_are_aggregated_across_cohorts(spark):
    markups, articles = map(
        list, zip(*(render_site_page("opaque", n) for n in range(400)))
    )

    def insert_block(page_number, css_class, text, is_content):
        block = f"<div class={css_class}>{text}</div>"
        markups[page_number] = markups[page_number].replace(
            "<div class=d>", block + "<div class=d>"
        )
        articles[page_number] += f" {text}" * is_content

    for page_number in (0, 1, 2):
        insert_block(
            page_number, "h", "A few of our pages have this sentence.", is_content=False
        )
    for page_number, rating in enumerate(["Good", "Good", "Good", "Poor"], start=10):
        insert_block(page_number, "i", rating, is_content=True)
    insert_block(
        20, "j", "Only copies of one article have this sentence.", is_content=True
    )
    markups, articles = markups + [markups[20]] * 3, articles + [articles[20]] * 3
    assert extract_single_host_texts(spark, markups, cohort_bytes=1) == articles
    assert extract_single_host_texts(spark, markups, cohort_bytes=10**9) == articles


@pytest.mark.parametrize("cohort_bytes", [1, 10**9])
def test_removes_boilerplate_despite_one_outlier_page(spark, cohort_bytes):
    markups, articles = map(
        list, zip(*(render_site_page("opaque", n) for n in range(200)))
    )
    markups[0] = markups[0].replace(
        "All our pages end with this sentence.", "A correction."
    )
    articles[0] += " A correction."
    assert (
        extract_single_host_texts(spark, markups, cohort_bytes=cohort_bytes) == articles
    )


def test_handles_edge_case_markup_on_single_page_hosts(spark):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>menu</nav><footer>foot</footer>": "",
        "<article></article><div>elsewhere</div>": "",
        "<p>a &amp;lt; b&#33;&nbsp;&eacute;<br>c<p>un<b>bro</b>ken\n": "a &lt; b! é c unbroken",
        '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><style>p{}</style><p>z': "z",
        "<article><p>a<span hidden>buy</span><p hidden>b<p title='>'>1 < 2</article>": "a 1 < 2",
        "<div class=a><p>one</p></div><div class=b><p>two</p></div>": "one",
        "<P CLASS='x>a &#" + "9" * 5_000 + "; b<!-- never closed <p>c": "a \ufffd b",
        "<article><h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>": "a b c d e",
        "<form><main><p>a<button><p>b</p></p><p>c<svg><svg></svg>d</svg>e</main></form>": "a ce",
        "<div><div>longest</div><div>more</div></div><div class=x>aside</div>": "longest more",
        "</div></p><![odd]><p>kept": "kept",
        "<p>the story itself</p><div class=related><article><h1>teaser": "the story itself",
        "<aside><article><h1>teaser</h1></article></aside>": "",
        "<article>" + "<div>w" * 3000: " ".join(["w"] * 3000),
        "<article>" + "<p>many words" * 60_000: " ".join(["many words"] * 60_000),
    }
    rows = [(n, f"http://host{n}.example", markup) for n, markup in enumerate(cases)]
    extracted_df = extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy(
        "page_id"
    )
    assert collect_rows(extracted_df, "text") == list(cases.values())


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>H<x-sub>2</x-sub>O is <tool-tip class=popup>wet</tool-tip>.",
            ["H2O is wet."],
        ),
        (
            "<p>Let <math><mi>x</mi><annotation>\\chi</annotation></math> be",
            ["Let x be"],
        ),
        ("<x-card>a</x-card><x-card>b<x-card>c</x-card>d</x-card>e", ["a", "bcd", "e"]),
        ("<p>a<x-tip hidden>b</x-tip><SPAN STYLE='DISPLAY: NONE'>c</SPAN>", ["a"]),
        ("<title>a <!-- b</title><p>c", ["c"]),
        ("<noscript><style>a</noscript><noframes><p>b</noframes><p>c", ["c"]),
        ("<div>a <textarea></div>b</textarea>c</div>", ["a c"]),
        ("<script><!-- write('<script>a</script>'); b --></script><p>c", ["c"]),
        (
            "<script><!-- a </script><p>b<script><!--> '<script>' </script><p>c",
            ["b", "c"],
        ),
        ("<p>a<script>b<p>c", ["a"]),
        ("<p>a</br>b", ["a b"]),
        ("<button>a</button><button>b<div>c</div>", ["c"]),
        ("<title>a<svg><path d=b><h1>c</h1><button><p>d</p></button>", ["c"]),
    ],
)
def test_parser_does_not_split_drop_or_add_text(markup, texts):
    assert parse_page(markup).texts == texts


def test_parses_many_unclosed_elements_in_one_pass():
    assert parse_page("<iframe>a<p>b" * 100_000).texts == ["b"] * 100_000


def test_random_markup_yields_subsequence_of_page_words(spark):
    tags = "article main section div p h1 h2 ul li form button textarea svg x-box nav a".split()
    rng = random.Random(0)

    def generate_fragment():
        tag = rng.choice(tags)
        words = " ".join(prose(rng.randrange(50), rng.choice([1, 12])))
        return rng.choice(
            [f"<{tag} href=/>", f"<{tag}>", f"</{tag}>", f" {words} ", " why? "]
        )

    markups = [
        "".join(generate_fragment() for _ in range(rng.randrange(60)))
        for _ in range(3_000)
    ]
    rows = [
        (n, f"http://host{n % 700}.example", markup) for n, markup in enumerate(markups)
    ]
    texts = collect_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id"), "text"
    )
    for markup, text in zip(markups, texts, strict=True):
        remaining_words = iter(" ".join(parse_page(markup).texts).split())
        assert all(word in remaining_words for word in text.split())


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    markup, article = render_site_page("semantic", 3)
    rows = [(1, "http://a.example", markup)] * 5 + [(None, None, markup)] * 2
    extracted_df = extract_main_text(
        with_clashing_columns(table(spark, rows, PAGES_SCHEMA))
    )
    assert collect_multiset(extracted_df, "page_id", "text") == {
        (1, article): 5,
        (None, article): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
