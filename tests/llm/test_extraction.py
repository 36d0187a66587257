"""Tests for main text extraction. All pages, hosts and reader comments are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.extraction import extract_main_text
from sluiceway.llm.markup import Page
from sluiceway.llm.queries import page_texts
from tests.llm.support import random_words

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "Some words that go on for a while. " * 20


def alone(source):
    page = Page.parse(source)
    return page.text_of(page.at(best.path)) if (best := page.best()) else ""


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("bare &lt;text&gt; where 1 < 2", "bare <text> where 1 < 2"),
        ("<nav>menu</nav><footer>legal</footer><div class=ad>buy</div>", ""),
        (
            "<P>a<B>b\n\t c<br>d<p>e &amp;amp; &#x263A;<ul><li>f<li>g</ul>",
            "ab c\nd\ne &amp; ☺\nf\ng",
        ),
        (
            "<script>'</p>'</script ><!-- <p>no --><style>p{}</style><p title='a>b'>yes<p>cut <a hr",
            "yes\ncut",
        ),
        (
            f"<article><header><h1>T</h1><p>By X</header><p>a<aside>{LONG_TEXT}</aside><p>b</article>",
            "T\na\nb",
        ),
        (
            f"<main><p>a<div id=comments><article><p>{LONG_TEXT[:200]}</article></div><p>{'b' * 80}</main>",
            f"a\n{'b' * 80}",
        ),
        (
            "<div class='post has-sidebar'>a<form>Sign up</form><p hidden>h<p class=share>s<p>b</div>",
            "a\nb",
        ),
        (
            "<form><div class=menu>m</div><div class=content><p>a<p>b</div></form>",
            "a\nb",
        ),
        (
            "<div><div><a href=/>Home page link</a></div><div><p>a <a href=x>b</a> c</div></div>",
            "a b c",
        ),
        (
            "<div><h1>T</h1><div><p>the body of it</div></div><div>x</div>",
            "T\nthe body of it",
        ),
        (
            "<div><section><p>the longer of two parts</section><section>b</section></div>",
            "the longer of two parts\nb",
        ),
        ("<table><tr><td><a href=/>Home</a><td><p>a<p>b</table>", "a\nb"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, "deep"),
    ],
    ids=range(14),
)
def test_extracts_text_from_single_page(source, text):
    assert alone(source) == text


def test_host_template_overrides_page_level_heuristic(spark):
    def make_page(page_id, article, comments):
        return f"<div class='k n-{page_id}'><p>{article}</div><div class=z><p>{comments}</div>"

    rows = [
        (page_id, f"https://a.example/{page_id}", make_page(page_id, LONG_TEXT, "nice"))
        for page_id in range(4)
    ]
    rows += [
        (4, "HTTP://user@A.example:80/x?y", make_page(4, "short", LONG_TEXT)),
        (5, "https://a.example/5", make_page(5, "", "a remark")),
        (6, "https://a.example/6", "<article>another template</article>"),
        (7, "https://b.example/", make_page(7, "short", LONG_TEXT)),
        (8, None, f"<p>{LONG_TEXT * 3000}"),
        *[(None, "no url", None)] * 2,
    ]
    name_collision_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: lit(name) for name in ("text", "host", "row")}
    )
    result = extract_main_text(name_collision_df).collect()
    assert [(row.host, row.row) for row in result] == [("host", "row")] * len(rows)
    expected = {
        4: "short",
        5: "",
        6: "another template",
        8: (LONG_TEXT * 3000).strip(),
        None: "",
    }
    assert {row.page_id: row.text for row in result} == dict.fromkeys(
        [0, 1, 2, 3, 7], LONG_TEXT.strip()
    ) | expected


LAYOUTS = [
    "<header>{menu}</header><div class=cookie-bar>{notice}</div><main><article>{title}{first}<div class=ad>{ad}</div>"
    "{rest}</article><section id=comments>{comments}</section></main><aside>{side}</aside><footer>{notice}</footer>",
    "<div class=w0><div class=a1>{menu}</div><div class=b2>{notice}</div><div class='k3 p{number:04}'>{title}{first}"
    "<div class=q4>{ad}</div>{rest}</div><div class=c5>{comments}</div><div class=s6>{side}</div></div>",
    "<div>{menu}</div><div class=c>{title}<div class=x>{first}{rest}</div><div class=y>{comments}</div></div>{notice}",
    "<table><tr><td class=l>{menu}<td class=m>{title}{first}{rest}<td class=r>{side}<tr><td>{notice}</table>",
]


def test_extracts_exact_article_with_and_without_semantic_markup(spark):
    rng, rows, expected = random.Random(0), [], {}

    def make_sentences(count, max_words):
        return [
            " ".join(random_words(rng, rng.randrange(8, max_words)))
            for _ in range(count)
        ]

    for page_id in range(160):
        title, (first, *rest) = make_sentences(1, 9)[0], make_sentences(
            rng.choice([1, 2, 5, 8, 12]), 80
        )
        menu = (
            "<ul>"
            + "".join(
                f"<li><a href=/{word}>{word}</a>" for word in random_words(rng, 8)
            )
            + "</ul>"
        )
        source = LAYOUTS[page_id % 4].format(
            number=page_id,
            title=f"<h1>{title}</h1>",
            first=f"<p>{first}</p>",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in rest),
            menu=menu,
            ad="Buy one now",
            notice=make_sentences(1, 40)[0],
            side=f"<p>{make_sentences(1, 40)[0]}</p>{menu}",
            comments="".join(
                f"<div><b>reader</b><p>{comment}</p></div>"
                for comment in make_sentences(rng.randrange(6), 60)
            ),
        )
        rows.append((page_id, f"https://host{page_id % 4}.example/{page_id}", source))
        expected[page_id] = "\n".join([title, first, *rest])
    assert (
        dict(
            extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_job_on_sample_data(spark, samples):
    expected = []
    for page in pq.read_table(f"{samples}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, page_texts(spark, samples).collect())) == sorted(expected)
