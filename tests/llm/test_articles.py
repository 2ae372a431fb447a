"""Tests for article extraction from synthetic HTML pages.

In a template, [[ and ]] enclose the expected article. {title}, {text} and {name} expand to new
random text each time, {advert} to one of three fixed texts, and {links} to a list of links. Content
in (+ +) appears one to four times, in (* *) zero to three times, and in (? ?) zero or one time.
"""

import html
import random
import re

import pytest

from tests.llm.support import prose, table
from tests.support.rows import collect_rows
from wardbook.llm.html_extraction import extract_main_text

PAGES_PER_HOST = 20
ARTICLE_TEMPLATE = "<h1>{title}</h1>(+<p>{text}</p>+)"

# These must be resolved by aligning pages from the same host, regardless of class and id names.
TEMPLATES_DETECTED_BY_EVIDENCE = {
    "named like a sidebar": f"<div class='page sidebar-right'>[[{ARTICLE_TEMPLATE}]]</div><div>Imprint</div>",
    "open for comments": "<h1>Site</h1><article class='post comments-open'>[[<h2>{title}</h2>"
    "(+<p>{text}</p>+)]]</article>",
    "sections": f"<article>[[{ARTICLE_TEMPLATE}<section id=binary-search><h2>Binary search</h2><p>{{text}}"
    "</section><section id=related-work><h2>Related work</h2><p>{text}</section>]]</article>",
    "inline names": f"<article>[[{ARTICLE_TEMPLATE}<pre>x = 1 <span class=hljs-comment># {{name}}</span></pre>"
    "<p>{text} <mark class=search-hit>{name}</mark> {text}</p>]]</article>",
    "recipe": f"<article>[[{ARTICLE_TEMPLATE}<h2 class=sub>Ingredients</h2><ul>(+<li>{{title}}+)</ul><table "
    "class=facts><tr><th class=k>Part<th class=v>Amount(+<tr><td>{name}<td>Some+)</table>]]"
    "<h2 class=more>Read on</h2><ul class=on>{links}</ul></article>",
    "signed comments": f"<article>[[{ARTICLE_TEMPLATE}]]<div class=x1>(*<div class=x2><h4>{{name}}</h4>"
    "<p>{text}</p></div>*)</div></article>",
    "bare comments": f"<article>[[{ARTICLE_TEMPLATE}]]<div class=x>(+<div><p>{{text}}</div>+)</div></article>",
    "loose comments": f"<article>[[{ARTICLE_TEMPLATE}]](*<div class=x>{{text}}</div>*)</article>",
    "listed comments": f"<div class=p>[[{ARTICLE_TEMPLATE}]]<h3>Responses</h3><ol>(*<li><b>{{name}}</b>"
    "<p>{text}</p><a href=#r>Reply</a>*)</ol></div>",
    "a lone comment": f"<article>[[{ARTICLE_TEMPLATE}]](?<div class=x><h3>Responses</h3><div class=y><div>"
    "{name}</div><p>{text}</p><a href=#r>Reply</a></div></div>?)</article>",
    "comments on every page": f"<article>[[{ARTICLE_TEMPLATE}]]<ol>(+<li><b>{{name}}</b><p>{{text}}</p>"
    "<a href=#r>Reply</a>+)</ol></article>",
    "comments as sections": f"<article>[[{ARTICLE_TEMPLATE}]]<div class=z>(*<section class=u><div>{{name}}"
    "</div><p>{text}</p><a href=#r>Reply</a></section>*)</div></article>",
    "comments of one line": f"<article>[[{ARTICLE_TEMPLATE}]]<ul class=z>(*<li><a href=/u>{{name}}</a> "
    "{text} <button>Reply</button></li>*)</ul></article>",
    "comments above their form": f"<article>[[{ARTICLE_TEMPLATE}]]<section class=z><h2>Have your say</h2>"
    "(*<blockquote><p>{text}</p><cite>{name}</cite></blockquote>*)<form><textarea></textarea>"
    "<button>Send</button></form></section></article>",
    "a form below the last section": f"<article>[[{ARTICLE_TEMPLATE}<section><h2>Method</h2><p>{{text}}</p>"
    "</section>]]<form><textarea></textarea><button>Send</button></form></article>",
    "buttons in the story": f"<article><div><button>Share</button></div>[[{ARTICLE_TEMPLATE}(*<div class=l>"
    "<pre>{text}</pre>]]<button>Copy</button>[[</div>*)]]<button>Like</button></article>",
    "offers": f"<article>[[{ARTICLE_TEMPLATE}(+<div class=o><h3>{{title}}</h3><p>{{text}}</p>]]<button>Buy"
    "</button>[[</div>+)]]</article>",
    "questions and answers": f"<article>[[{ARTICLE_TEMPLATE}<h2>Questions</h2><div class=q>(+<div class=i>"
    "<p class=a>{title}?</p><p class=b>{text}</p></div>+)</div>]]</article>",
    "comments that ask": f"<article>[[{ARTICLE_TEMPLATE}]]<div class=x>(+<div><p>{{text}}?</div>+)</div>"
    "</article>",
    "cards under a heading": f"<article>[[{ARTICLE_TEMPLATE}<h2>{{title}}</h2><div class=g>(+<div class=c>"
    "<h4>{title}</h4><p>{text}</p></div>+)</div>]]</article>",
    "comments longer than the post": "<div class=a>[[<h1>{title}</h1><p>{text}</p>]]</div><div "
    "class=b>(*<div><div>{name}</div><p>{text} {text}</p></div>*)</div>",
    "no names at all": f"(?<div><p>{{advert}}</div>?)<div><ul>{{links}}</ul></div><div>[[{ARTICLE_TEMPLATE}]]"
    "</div><div><p>The same long terms of use, at the foot of every page.</div>",
    "adverts between paragraphs": f"<div class=s>[[{ARTICLE_TEMPLATE}]]<div class=k><p>{{advert}}</div>"
    "[[<p>{text}</p>]]</div>",
    "paragraphs in boxes": "<div class=m>{links}</div><div class=s>[[<h1>{title}</h1><p>{text}</p>"
    "<div class=b>(+<div class=t><p>{text}</p></div>+)</div>]]</div><div class=f>{title}</div>",
    "repeated sections": f"<div class=s>[[{ARTICLE_TEMPLATE}(*<div class=c><h2>{{title}}</h2><p>{{text}}</p>"
    "</div>*)]]</div><div class=f>{text}</div>",
    "three parts": "<div class=s>[[<h1>{title}</h1><div class=i><p>{text}</div><div class=m>"
    "(+<p>{text}+)<p>{text}</div><div class=e><p>{text}</div>]]</div><div class=f><p>{text}</div>",
    "insets": f"<div class=s>[[{ARTICLE_TEMPLATE}(*<div class=n><p class=t>Note</p><p>{{text}}</p></div>*)"
    "<p>{text}</p>]]</div>",
    "long listing": "<div class=s>[[<h1>{title}</h1><p>{text}</p><div class=l><pre>{text} {text} "
    "{text} {text} {text} {text} {text}</pre></div><p>{text}</p>]]</div><div class=f>{text}</div>",
    "closing listings": f"<div class=s>[[{ARTICLE_TEMPLATE}(*<div class=l><pre>{{text}}</pre></div>*)]]</div>",
    "data sheet": f"<div class=s>[[{ARTICLE_TEMPLATE}<div class=d>(+<div class=r><div class=k>Size</div>"
    "<div class=v>{name}</div></div>+)</div>]]</div>",
    "sections of first rank": "<div class=s>[[<h1>{title}</h1>(+<section><h1>{title}</h1><p>{text}"
    "</section>+)]]</div><div class=f>{title}</div>",
    "formulas": "<article>[[<h1>{title}</h1>(+<p>{text} <math><mi>x</mi></math> {text} <tool-tip>"
    "see</tool-tip></p>+)]]</article>",
    "signed quotations": f"<article>[[{ARTICLE_TEMPLATE}(*<blockquote><p>{{text}}</p><footer>{{name}}</footer>"
    "</blockquote>*)<p>{text}</p>]]</article>",
    "main by its role": f"<div role=main>[[{ARTICLE_TEMPLATE}]]</div><div class=z><p>{{text}} {{text}} "
    "{text} {text}</p></div>",
    "folded sections": f"<article>[[{ARTICLE_TEMPLATE}(+<div class=i><h3><button>{{title}}</button></h3>"
    "<div hidden=until-found><p>{text}</p></div></div>+)]]</article>",
    "links to the top": f"<article>[[{ARTICLE_TEMPLATE}(+<section><p>{{text}}</p><p>{{text}}</p>]]<a href=#t>"
    "Top</a>[[</section>+)]]</article>",
    "quotations to share": f"<article>[[{ARTICLE_TEMPLATE}(*<div class=q><blockquote>{{text}}</blockquote>]]"
    "<button>Share</button>[[</div>*)]]</article>",
    "a form in the body": "<article>[[<h1>{title}</h1><p class=l>{text}</p><div class=b><h2>Facts"
    "</h2><p>{text}</p>]]<form><textarea></textarea></form></div></article>",
    "closing sub-items": f"<article>[[{ARTICLE_TEMPLATE}<ul>(*<li>{{title}}<ul><li>{{text}}<li>{{text}}</ul>"
    "</li>*)</ul>]]</article>",
    "loose furniture": f"<article>[[{ARTICLE_TEMPLATE}]]<ins class=k>{{advert}}</ins>[[<p>{{text}}</p>]]"
    "<span role=navigation>{title}</span></article>",
    "loose links": f"<article>[[{ARTICLE_TEMPLATE}]]<a href=/a>{{name}}</a> <a href=/>All posts</a></article>",
    "flat page": f"<p>We use cookies.</p><div>{{title}}</div>[[{ARTICLE_TEMPLATE}]]<div>{{title}}</div>",
    "page in a form": f"<form><div class=m>{{links}}</div><div class=s>[[{ARTICLE_TEMPLATE}]]</div></form>",
    "title in the header": "<header><div>Site</div>[[<h1>{title}</h1>]]</header><div class=s>"
    "[[(+<p>{text}</p>+)]]</div>",
    "teasers as articles": f"<div class=s>[[{ARTICLE_TEMPLATE}]]</div><div class=t>(+<article><h3><a href=/t>"
    "{title}</a></h3><p>{title} {title}</p></article>+)</div>",
}

# Here the boilerplate text differs on every page, so only its class or id and structure identify it.
TEMPLATES_DETECTED_BY_NAMES = {
    "boxes": f"<article>[[{ARTICLE_TEMPLATE}]]<div class=ad-slot><p>{{text}}</div>[[<p>{{text}}</p>]]"
    "<p class=sponsored>{text}</p></article>",
    "plain comments": f"<article>[[{ARTICLE_TEMPLATE}]]<section id=comments><h2>Comments</h2>(+<p>{{text}}+)"
    "</section></article>",
    "long sidebar": "<div class=sidebar><p>{text} {text} {text}</div><div class=s>[[<h1>{title}"
    "</h1><p>{text}</p>]]</div>",
}


def render_page(template, rng):
    """Render a template and return the page's HTML and its expected article text."""
    repeat_ranges = {"+": (1, 4), "*": (0, 3), "?": (0, 1)}

    def generate_text(num_words):
        return " ".join(prose(rng.random(), num_words))

    def fill_placeholder(match):
        if match[1] == "advert":
            return " ".join(prose(rng.randrange(3), 30))
        if match[1] == "links":
            return "".join(
                f"<li><a href=/{n}>{generate_text(3)}</a></li>" for n in range(4)
            )
        return generate_text({"title": 4, "text": 25, "name": 1}[match[1]])

    expanded = re.sub(
        r"\(([+*?])(.*?)\1\)",
        lambda m: m[2] * rng.randint(*repeat_ranges[m[1]]),
        template,
    )
    markup = re.sub(r"{(\w+)}", fill_placeholder, expanded)
    article = re.sub("<[^>]*>", " ", " ".join(re.findall(r"\[\[(.*?)\]\]", markup)))
    return re.sub(r"\[\[|\]\]", "", markup), " ".join(html.unescape(article).split())


def rewrite_class_and_id_attributes(markup, rewrite_attribute):
    return re.sub(
        r" (class|id)=('[^']*'|[^ >]*)", lambda m: rewrite_attribute(m[1], m[2]), markup
    )


def find_misextracted_pages(spark, templates, transform=str, **options):
    """Return one (page, extracted text) example for each template that is extracted incorrectly."""
    rng = random.Random(0)
    pages = [
        (name, *render_page(template, rng))
        for name, template in templates.items()
        for _ in range(PAGES_PER_HOST)
    ]
    rows = [
        (n, f"http://{name}.example", transform(page))
        for n, (name, page, _) in enumerate(pages)
    ]
    pages_df = table(spark, rows, "page_id long, url string, html string")
    texts = collect_rows(
        extract_main_text(pages_df, **options).orderBy("page_id"), "text"
    )
    return {
        name: (page, text)
        for (name, page, expected), text in zip(pages, texts)
        if text != expected
    }


@pytest.mark.parametrize("cohort_bytes", [1, 10**9])
def test_extracts_exact_article_from_every_layout(spark, cohort_bytes):
    assert (
        find_misextracted_pages(
            spark,
            TEMPLATES_DETECTED_BY_EVIDENCE | TEMPLATES_DETECTED_BY_NAMES,
            cohort_bytes=cohort_bytes,
        )
        == {}
    )


@pytest.mark.parametrize("names", ["scrambled", "different every time", "removed"])
def test_extraction_does_not_require_classes_or_ids(spark, names):
    rng = random.Random(1)

    def rewrite_attribute(attribute, value):
        letters = (random.Random(value) if names == "scrambled" else rng).choices(
            "bcdfgh", k=12
        )
        return "" if names == "removed" else f" {attribute}={''.join(letters)}"

    assert (
        find_misextracted_pages(
            spark,
            TEMPLATES_DETECTED_BY_EVIDENCE,
            lambda page: rewrite_class_and_id_attributes(page, rewrite_attribute),
        )
        == {}
    )


def test_extraction_does_not_require_article_element(spark):
    assert (
        find_misextracted_pages(
            spark,
            TEMPLATES_DETECTED_BY_EVIDENCE,
            lambda page: page.replace("article", "div"),
        )
        == {}
    )
