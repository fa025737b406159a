"""The block labeller on pages made up for the tests: unknown names, elements left open, very long pages."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from tidewater.llm import html_text as H


def page(seed, names=None):
    """A page with a menu, an advert, an article and comments, and the text of its article; ``names`` are those of its parts."""
    draw = random.Random(seed)
    nav, ad, main, comments = names or ("nav", "ad", "article", "comments")

    def words(*span):
        return " ".join(draw.choice(["stone", "river", "cloud", "field", "lamp", "house"]) for _ in range(draw.randint(*span)))

    text = [words(15, 60) for _ in range(draw.randint(2, 6))]
    return (f"<body><div class={nav}>" + "".join(f"<li><a href=x>{words(1, 2)}</a></li>" for _ in range(5)) + f"</div><div class={ad}>Buy {words(2, 5)} now</div>"
            + f"<div class={main}>" + "".join(f"<p>{t}</p>" for t in text) + f"</div><div class={comments}>" + "<p>I agree, thanks!</p>" * draw.randint(1, 3) + "</div></body>"), text


@pytest.fixture(scope="module")
def labeller():
    return H.train_labeller([H.page_blocks(page(i)[0]) for i in range(60)], steps=300)


@pytest.mark.parametrize("names", [None, ("zone1", "zone2", "zone3", "zone4"), ("links", "offer", "text", "voices")])
def test_parts_with_unlisted_names(labeller, names):
    wanted = found = wrong = 0
    for i in range(100, 160):
        html, text = page(i, names)
        blocks = H.page_blocks(html)
        kept = [t for (_, t, _), p in zip(blocks, labeller.probabilities([H.block_vectors(blocks)])[0], strict=True) if p >= 0.5]
        wanted, found, wrong = wanted + len(text), found + len(set(kept) & set(text)), wrong + len(set(kept) - set(text))
    assert found >= 0.9 * wanted
    assert wrong <= 0.02 * wanted


@pytest.mark.parametrize("item", ["<li>item {}", "<tr><td>item {}", "<div class=c{}><p>item {}</p>"])
def test_elements_left_open_take_little_memory(item):
    html = "<body><ul>" + "".join(item.replace("{}", str(i % 50)) for i in range(50_000))
    tracemalloc.start()
    blocks = H.page_blocks(html)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == 50_000
    assert peak < 200e6


def test_a_long_page_is_not_padded_onto_others():
    sizes = [1] * 100 + [300] * 60 + [50_000]
    groups = list(H._side_by_side(list(range(161)), sizes))
    assert [k for g in groups for k in g] == list(range(161))
    assert max(len(g) * sizes[g[-1]] for g in groups if len(g) > 1) <= 16_384
    assert groups[-1] == [160]


def test_page_texts_of_a_table(spark, tmp_path):
    pages = {i: page(i) for i in range(80)}
    rows = [(i, f"u{i}", html) for i, (html, _) in pages.items()] + [(100, "none", None), (101, "empty", "")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    df.limit(0).write.parquet(f"{tmp_path}/no/pages.parquet")
    got = {r.page_id: r for r in H.page_texts(spark, str(tmp_path)).collect()}
    assert got[100].text == got[101].text == "" and got[100].n_chars == 0
    same = sum(got[i].text == "\n".join(text) for i, (_, text) in pages.items())
    assert same >= 76
    assert all(got[i].n_chars == len(got[i].text) for i in pages)
    assert H.page_texts(spark, f"{tmp_path}/no").where(F.lit(True)).count() == 0
