"""Test block parsing of malformed HTML, the CRF against brute force, and extraction from unseen pages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridomen.execution import create_local_df
from gridomen.llm.blocks import Page
from gridomen.llm.crf import ChainModel
from gridomen.llm.extraction import MainTextModel
from tests.llm.corpora import random_text
from tests.support import rows_of

CHAINS = [[["a"], ["b"], ["a", "c"], ["b"]], [], [["c"]], [["b"], ["b", "c"], ["a"]]]


def make_synthetic_page(seed, label_attr=""):
    rng = random.Random(seed)
    blocks = [
        random_text((seed, n), rng.randint(1, 40)) for n in range(rng.randint(2, 7))
    ]
    html = (
        f"<nav><a href=/>{random_text(seed, 2)}</a></nav><article{label_attr}><h1>{blocks[0]}</h1>"
        + "".join(f"<p>{block}" for block in blocks[1:])
        + f"<div class=ad{label_attr and ' data-main=false'}>{random_text(-seed, 9)}</div></article>"
        + f"<section id=comments><p>{random_text(seed + 0.5, 30)}</section><footer>&copy; {random_text(seed, 4)}</footer>"
    )
    return html, " ".join(blocks)


def score_of(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for features, label in zip(chain, labels)
        if label
        for name in features
    )
    return emission_score + sum(model.transitions[a, b] for a, b in pairwise(labels))


@pytest.fixture(scope="module")
def model(spark):
    pages = [(make_synthetic_page(seed, " data-main")[0],) for seed in range(40)] + [
        (None,)
    ]
    return MainTextModel.train(create_local_df(spark, pages, "html string"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p><p>x'</script><p>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p><b>one<br>two<p>th<i>r</i>ee</b>\n\t four", ["one two", "three four"]),
        (
            "<P title='a > b'>1 < 2 &amp;amp; &#233;&eacute;&#x41;&nbsp;!</P>",
            ["1 < 2 &amp; ééA !"],
        ),
        (
            "<div>a<ul><li>b<li><p>c<li>d</ul>e</div>f</span></div>",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            "<p>a<svg><text>b</text></svg> c<svg/> d<div hidden>e</div><p style='display: none'>f",
            ["a c d"],
        ),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>a<script>never closed", ["a"]),
    ],
)
def test_html_is_split_into_visible_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_labels_do_not_leak_into_features():
    assert (
        Page(make_synthetic_page(1, " data-main")[0]).features()
        == Page(make_synthetic_page(1)[0]).features()
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        model = ChainModel(
            dict(zip("abc", rng.normal(size=3))), rng.normal(size=(2, 2))
        )
        best_paths = [
            max(
                product((0, 1), repeat=len(c)),
                key=lambda labels: score_of(model, c, labels),
            )
            for c in CHAINS
        ]
        assert model.decode(CHAINS).tolist() == [
            label for labels in best_paths for label in labels
        ]


def test_fit_maximizes_penalized_log_likelihood():
    true_labels = [(1, 0, 1, 1), (), (0,), (0, 0, 1)]

    def objective(params):
        model = ChainModel(dict(zip("abc", params[4:])), params[:4].reshape(2, 2))
        log_normalizers = (
            np.logaddexp.reduce(
                [score_of(model, c, y) for y in product((0, 1), repeat=len(c))]
            )
            for c in CHAINS
        )
        return (
            sum(map(score_of, [model] * 4, CHAINS, true_labels))
            - sum(log_normalizers)
            - params @ params / 2
        )

    fitted = ChainModel.fit(
        CHAINS, [label for labels in true_labels for label in labels]
    )
    optimum = np.append(fitted.transitions, [fitted.weights[name] for name in "abc"])
    assert all(
        objective(optimum + step) < objective(optimum) > objective(optimum - step)
        for step in 0.01 * np.eye(7)
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark, model):
    paragraph = random_text("long", 30)
    cases = [make_synthetic_page(seed) for seed in (*range(100, 130), 100)] + [
        (None, ""),
        ("", ""),
        ("<nav><a>x", ""),
    ]
    cases += [
        ("<article>" + f"<p>{paragraph}" * 8_000, " ".join([paragraph] * 8_000)),
        ("<div>" * 20_000, ""),
    ]
    pages_df = create_local_df(spark, cases, "html string, wanted string").withColumn(
        "text", lit("mine")
    )
    results = rows_of(model.extract(pages_df), "text", "wanted")
    assert len(results) == len(cases) and all(
        text == expected for text, expected in results
    )
    assert model.extract(pages_df.limit(0)).collect() == []


def test_training_without_labels_raises(spark):
    with pytest.raises(ValueError, match="data-main"):
        MainTextModel.train(create_local_df(spark, [], "html string"))
