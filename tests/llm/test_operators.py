"""Operators on small rows made up for the tests, odd ones included, against plain Python or exact round trips."""

import os
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import contamination, html_text, languages, ngram_lm, packing, quality, quotes, simhash, token_counts, toxicity
from tidewater.llm.fm_index import FMIndex

TEXTS = [None, "", "  \n ", "One", "a b a b a b a b", "x y z " * 40, "The cat sat. The cat sat.\nThe cat sat.\n", "ünï ☃ 日本 #!|", "w" * 5000,
         " ".join(f"word{i % 97} and{i % 31}" for i in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    # A repeated row and a column named like a result, besides the texts.
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id bigint, text string, n_words string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_words_match_a_plain_count(docs):
    for r in docs.select("text", quality.text_measures(docs.text).alias("m")).collect():
        w = re.findall(r"[^ \t-\r]+", r.text or "")
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k for i in range(len(w) - 2) if seen[w[i], w[i + 1], w[i + 2]] > 1 for k in (i, i + 1, i + 2)}
        assert (r.m.n_words, r.m.word_chars, r.m.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_quality_keeps_all_columns_and_survives_no_rows(docs, none):
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(none).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = " ".join(f"t{i}" for i in range(400))
    texts = [None, "", base, base, *[base.replace(f"t{i} ", f"u{i} ") for i in range(0, 390, 13)], *[f"{i} other text {i * i}" for i in range(30)]]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    group = {i: i for i in found}
    for _ in found:
        for a in found:
            for b in found:
                if ((found[a].fingerprint ^ found[b].fingerprint) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[i] == found[i].component_id for i in found):
            break
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(set(group.values())) < len(texts) - 5


@pytest.mark.parametrize("crowded", [3, 50, 20_000])
def test_links_at_crowded_anchors_match_all_pairs(spark, crowded):
    r = np.random.default_rng(5)
    # One upper half for most, lower halves in clusters whose members differ in a few bits, and the same with the halves exchanged.
    lower = [int(c) ^ sum({1 << int(b) for b in r.integers(0, 32, r.integers(0, 5))}) for c in r.integers(0, 2**32, 40) for _ in range(5)]
    prints = {0xABCD1234 << 32 | x ^ (1 << 40 if x % 7 == 0 else 0) for x in lower} | {x << 32 | 0x77 for x in lower}
    prints = np.array(sorted(prints), np.uint64)
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.print_links(spark.createDataFrame(rows, "fingerprint bigint, doc_id bigint"), 3, crowded).collect()
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    assert all(near[a, b] for a, b in links)

    def groups(pairs):
        group = np.arange(len(prints))
        while True:
            before = group.copy()
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
            if (group == before).all():
                return group.tolist()

    assert groups(links) == groups(np.argwhere(near))
    assert len(set(groups(links))) < len(prints) * 0.9


def test_frequent_lengths_are_numbered_in_parts(spark):
    pieces = spark.createDataFrame([(i, 0, 3 if i % 4 else 5) for i in range(200)], "doc_id bigint, piece int, length bigint")
    rows = packing.pack_pieces(pieces, 8, part_rows=10).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows["doc_id"]) == list(range(200)) and rows["sequence_id"].nunique() == 100
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()


def test_token_counts_match_the_tokenizer():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    words = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *words, *[(f"<0x{i:02X}>", -5.0) for i in range(256)]], unk_id=0, byte_fallback=True))
    model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(r"[ \t-\r]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always")])
    count = token_counts.word_counter(words)
    for text in filter(None, TEXTS):
        assert sum(count(w.decode())[0] for w in text.encode().split()) == len(model.encode(text, add_special_tokens=False).ids)


def test_main_text_of_a_page():
    def part(name, text):
        return f'<div class="{name}"><p>{text}</p></div>'
    pages = [html_text.page_blocks(f"<body><nav><li><a href=x>Go {i}</a></li></nav><article><h1>Head {i}</h1>" + f"<p>Some &amp; text {i}.<br>More</p>" * (2 + i % 4)
                                   + "</article><footer>Foot</footer>") for i in range(40)]
    net = html_text.train_labeller(pages, steps=300)
    blocks = html_text.page_blocks("<script>no()</script>" + part("cookie-notice", "We ask") + "<main><h1>Title</h1><p>Body  &lt;one&gt;</p></main>" + part("comments", "Nice"))
    assert [b[1] for b in blocks] == ["We ask", "Title", "Body <one>", "Nice"]
    assert [bool(p >= 0.5) for p in net.probabilities([html_text.block_vectors(blocks)])[0]] == [False, True, True, False]
    assert html_text.page_blocks(None) == []


def test_all_words_and_all_parts_of_a_page_count():
    one, two = html_text.block_vectors([(["p"], "word " * 600 + last, 0.0) for last in ("here", "gone")])
    assert (one != two).any()
    # Only the last block is in a part with a name.
    pages = [[([], "text", 0.0)] * 5 + [(["footer"], "text", 0.0)]] * 4
    net = html_text.train_labeller(pages, steps=10, max_blocks=3)
    assert any((a != b).any() for a, b in zip(net.weights, html_text.BlockLabeller().weights, strict=True))


def test_base_score_and_blocks_do_not_matter(docs):
    few, many = ({(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in ngram_lm.score_texts(docs, docs.doc_id < 8, size).collect()} for size in (10**7, 900))
    assert few == many and (1, 1, 1) in {r[:3] for r in few}


def test_index_finds_every_place():
    r = np.random.default_rng(1)
    text = r.integers(1, 5, 500)
    index = FMIndex(text)
    for phrase in ([1], [2, 3], [4, 4, 1], [900, 1], [1, 900]):
        low, high = index.search(np.array([phrase]))
        want = [i for i in range(len(text) - len(phrase) + 1) if list(text[i:i + len(phrase)]) == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0]))) == want


def test_contamination_in_one_or_many_blocks(spark, docs, none):
    bench = spark.createDataFrame([(1, "word1 and1 word2 AND2"), (2, None), (None, "cat sat"), (3, "One!")], "item_id bigint, text string")
    one, many = ({r.doc_id: (r.n_words, contamination_spans(r), tuple(r["items"])) for r in contamination.benchmark_passages(docs, bench, block_chars=n).collect()} for n in (10**6, 5))
    assert one[6][1] == {1, 2, 4, 5, 7, 8} and one[3] == (1, {0}, (3,)) and one[9][2] == (1,)
    assert one == many
    assert contamination.drop_contaminated(none, bench).count() == 0
    assert contamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_every_document_keeps_its_row_in_one_or_many_blocks(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "x a b y"), (None, "nothing"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "item_id bigint, text string")
    one, many = (Counter((r.doc_id, r.n_words, tuple(map(tuple, r.spans)), tuple(r["items"])) for r in contamination.benchmark_passages(docs, bench, block_chars=n).collect()) for n in (10**6, 1))
    assert one == many == Counter([(1, 4, ((0, 4),), (1, 2, 3))] * 2 + [(None, 4, ((1, 3),), (1,)), (None, 1, (), ()), (2, 0, (), ())])


def contamination_spans(row):
    return {w for s in row.spans for w in range(s.start, s.stop)}


def test_languages_of_mixed_and_empty_texts(spark):
    rows = [("the house of the man and the dog " * 9, "en"), ("das haus und der hund ist nicht da " * 9, "de"), ("x", None)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(t,) for t in ("the man and the house", "der hund und das haus", None, "12 ☃", rows[0][0] + rows[1][0])], "text string")
    got = [r.l for r in texts.select(languages.detect_languages(texts.text, model).alias("l")).collect()]
    assert [g.lang_pred for g in got[:4]] == ["en", "de", "und", "und"] and sorted(got[4].languages) == ["de", "en"]


def test_packing_is_gapless_and_encodes_exactly(docs, none):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = packing.WordIds(file)
    for text in [*TEXTS, "it's 12,5 <|endoftext|> É́x a b"]:
        assert ids.encode(text) == np.array(Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
    rows = packing.pack_documents(docs, length=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64 and rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    assert packing.pack_documents(none).count() == 0


def test_toxicity_learns_stems_and_survives_no_labels(spark, docs, none):
    # Made-up words stand for insults.
    rows = [(i, f"plain text {i} " + (f"grumbl{'aeiou'[i % 5]}x" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    new = spark.createDataFrame([("some grumblyy words",), ("some fine words",)], "text string")
    bad, good = (r.s for r in new.select(toxicity.toxicity(new.text, model).alias("s")).collect())
    assert bad > 0.7 > 0.5 > good
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_quotation_threads(spark):
    # Invented mail turns.
    rows = [(1, "Hello all"), (2, "> hello  ALL\n\nHi"), (3, ">> Hello all\n> Hi\n\nBye"), (4, "> never said\nNew"), (5, None), (6, "> Hello all\nHi"), (6, "> Hello all\nHi")]
    got = {r.message_id: (r.reply_to, r.conversation_id, r.depth, r.text) for r in quotes.link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert got == {1: (None, 1, 0, "Hello all"), 2: (1, 1, 1, "Hi"), 3: (2, 1, 2, "Bye"), 4: (None, 4, 0, "New"), 5: (None, 5, 0, ""), 6: (1, 1, 1, "Hi")}


def test_quotes_belong_to_the_latest_earlier_message(spark):
    # Invented mail turns: two conversations open alike, and a message says again what it quotes.
    rows = [(1, "Good morning"), (2, "> Good morning\n\nFirst"), (3, "Good morning"), (4, "> good morning\n\nGood morning"), (5, "> Good morning\n\nLast")]
    got = {r.message_id: (r.reply_to, r.conversation_id) for r in quotes.link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert got == {1: (None, 1), 2: (1, 1), 3: (None, 3), 4: (3, 3), 5: (4, 3)}


def test_deeper_quotes_stand_in_for_a_missing_parent(spark):
    # Invented mail turns: message 2 is empty, and what message 4 answers is missing.
    rows = [(1, "Opening"), (2, "> Opening\n\n"), (3, ">> Opening\n> \n\nStill here"), (4, ">>> Opening\n>> Still here\n> lost\n\nMe too"), (5, ">> Opening\n> Me too\n\nEnd")]
    got = {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in quotes.link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert got == {1: (None, 1, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (3, 1, 2), 5: (4, 1, 3)}


def test_latest_sayings_of_a_passage_in_many_parts(spark):
    rows = [(i, int(i % 3 > 0), i % 2 * 5) for i in range(400)] + [(7, 1, 9)]
    got = {(r.message_id, r.hash): r.said_by for r in quotes.latest_sayings(spark.createDataFrame(rows, "message_id bigint, level int, hash bigint")).collect()}
    want = {(i, h): max((m for m, v, x in rows if not v and x == h and m < i), default=None) for i, level, h in rows if level}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_rows_are_removed_by_themselves_not_by_id(spark):
    long = " ".join(f"t{i}" for i in range(400))
    rows = [(None, "a b c"), (1, "a b c"), (1, "clean words here"), (2, long), (None, long), (3, long), (3, "some other text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert Counter(map(tuple, contamination.drop_contaminated(docs, bench).collect())) == Counter(rows[2:])
    assert Counter(map(tuple, simhash.drop_near_duplicates(docs).collect())) == Counter([rows[1], rows[2], rows[3], rows[6]])


def test_pipeline_runs_over_odd_rows(spark, data_dir):
    import corpus_pipeline
    assert Path(corpus_pipeline.__file__).exists()
    packed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert packed.count() > 0 and packed.selectExpr("max(offset + length)").first()[0] <= 2048


@pytest.mark.parametrize("text", [">" * 100_000 + " deep", "> \t" * 50_000 + "deep", "\n".join(f"{'>' * (i // 7 % 3)} line {i}" for i in range(100_000)), "same\n" * 100_000])
def test_quotes_of_very_long_messages(spark, text):
    start = time.perf_counter()
    found = spark.createDataFrame([(text,)], "text string").select(quotes.quoted_passages(F.col("text"))).first()[0]
    assert time.perf_counter() - start < 20
    signs = [re.match(r"[ \t>]*", line)[0] for line in text.split("\n")]
    assert "\n".join(p.passage for p in found) == "\n".join(line[len(s):] for line, s in zip(text.split("\n"), signs, strict=True) if line[len(s):])
    assert max(p.level for p in found) == max(s.count(">") for s in signs)
