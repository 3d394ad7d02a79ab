"""Tests for the HTML block parser, the CRF, and text extraction on held-out pages. All pages are synthetic."""

import itertools

import numpy as np
import pytest

from logloom.llm.crf import Chain, Crf
from logloom.llm.html_blocks import parse_page
from logloom.llm.html_extraction import extract_main_text, train_extractor
from tests.llm.corpora import TextGenerator

BOILERPLATE = [
    '<nav{mark}><ul><li><a href="/">{word}</a><li><a href="/">{word}</a></ul></nav>',
    '<div class="cookie-notice"{mark}>{prose}</div>',
    "<aside{mark}><h3>{word}</h3><p>{prose}</p></aside>",
    '<div id="ad-top"{mark}><p>{prose}</div>',
    '<section class="comments"{mark}><article><p>{prose}</p></article></section>',
    "<form{mark}><p>{prose}<button>{word}</button></form>",
    "<footer{mark}>{prose}</footer>",
]


def generate_page(seed, labelled):
    """Return a synthetic HTML page and its expected main text."""
    generator = TextGenerator(seed)
    main_attr, boilerplate_attr = (
        (' data-main="yes"', ' data-main="no"') if labelled else ("", "")
    )

    def make_boilerplate(max_blocks):
        templates = generator.sample(BOILERPLATE, generator.randint(0, max_blocks))
        return "".join(
            template.format(
                mark=boilerplate_attr,
                word=generator.words(1)[0],
                prose=generator.prose(30),
            )
            for template in templates
        )

    title, *paragraphs = [
        generator.prose(generator.choice([2, 9, 60]))
        for _ in range(generator.randint(2, 6))
    ]
    body = f"<h1>{title}</h1>" + "".join(
        f"<p>{text}</p>{make_boilerplate(1)}" for text in paragraphs
    )
    article = generator.choice(
        [
            f"<article{main_attr}>{body}</article>",
            f'<div class="post-body"{main_attr}>{body}</div>',
        ]
    )
    return f"<body>{make_boilerplate(3)}{article}{make_boilerplate(3)}", " ".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        ("<div>a<div>b</div>c</div></div></span>d", ["a", "b", "c", "d"]),
        (
            "&amp;lt; &#233;&eacute;&#x1F600; 1 < 2 &nosuch;",
            ["&lt; éé😀 1 < 2 &nosuch;"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p>a<span hidden>b</span><svg><text>c</text></svg>d<div style="display: none"><p>e</div>',
            ["ad"],
        ),
        ("<![if x]><![odd]><table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=range(8),
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_block_belongs_to_innermost_enclosing_element():
    blocks = parse_page(
        "<p><a>link</a> text<p><span><a>all</a></span><li><i>one</i><b>two</b>"
    ).blocks
    assert [(block.element.tag, block.link_share) for block in blocks] == [
        ("p", 0.5),
        ("a", 1),
        ("li", 0),
    ]


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for _ in range(30):
        scores, steps, transitions = (
            rng.normal(size=7),
            rng.integers(2, size=7),
            rng.normal(size=(2, 2, 2)),
        )
        labellings = np.array(list(itertools.product([0, 1], repeat=7)))
        totals = labellings @ scores + transitions[
            steps[1:], labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        model = Crf(
            {str(index): score for index, score in enumerate(scores.tolist())},
            transitions,
        )
        assert (
            model.decode(Chain([[str(index)] for index in range(7)], steps))
            == labellings[totals.argmax()].tolist()
        )


def test_crf_learns_label_transitions():
    chains = [
        Chain([[start], [], [], []], [0, 0, 1, 0]) for start in ("on", "off")
    ] * 10
    model = Crf.fit(
        chains,
        [[True, True, False, False], [False, False, True, True]] * 10,
        step_kinds=2,
    )
    assert model.decode(Chain([["on"], [], [], [], []], [0, 1, 0, 0, 1])) == [
        True,
        False,
        False,
        False,
        True,
    ]


def test_extracts_exact_main_text_from_held_out_pages(spark):
    training = spark.createDataFrame(
        [generate_page(seed, labelled=True)[:1] for seed in range(150)], "html STRING"
    )
    held_out = [generate_page(seed, labelled=False) for seed in range(200, 300)]
    held_out.append(
        (
            "<article>" + "<p>A long page goes on." * 20_000,
            " ".join(["A long page goes on."] * 20_000),
        )
    )
    pages = spark.createDataFrame(held_out, "html STRING, expected STRING")
    extracted = extract_main_text(
        pages, train_extractor(training, max_training_pages=120)
    )
    assert extracted.where("text != expected").count() == 0
