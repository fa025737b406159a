"""Personal data in texts made up for the tests: plain patterns as a reference, disguises by what they hide."""

import hashlib
import re
import time

import pytest

from tidewater.llm import personal_data as P

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
CLEAN = ["", "no data here", "We met at noon. One dot two, at the dot.", "Look at home.Then at 3 @ 4.50 for one two three.",
         "un deux trois quatre", "Call plus 5 of them", "1,234,567 and 12-34-56", "version 1.2.3", "ist null und eins"]


def reference(text):
    """All matches of the stated patterns that pass their checks."""
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            odd, even = digits[-1::-2], digits[-2::-2]
            luhn = (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (int(d) > 4) for d in even)) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split(".")) or kind == 2 and 14 <= len(digits) <= 19 and luhn
                    or kind == 3 and 10 <= len(digits) <= 15):
                yield m.start(), kind, m.end()


def test_plain_spans_match_the_patterns():
    from hypothesis import given, settings
    from hypothesis import strategies as st
    piece = st.sampled_from(["a", "b.c", "@", ".", "-", "+1", " ", "(5)", "12", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+49 30 1234567", "_x%", "é", "\n", "0"])

    @settings(max_examples=2000, deadline=None)
    @given(st.lists(piece, max_size=14).map("".join))
    def same(text):
        assert list(P.plain_spans(text)) == list(reference(text))

    same()


@pytest.mark.parametrize(("text", "kind", "hidden"), [
    ("mail ann.b [at] site [dot] org now", 0, "ann.b [at] site [dot] org"),
    ("mail ann at my-site dot co dot uk now", 0, "ann at my-site dot co dot uk"),
    ("an ann(at)site.org wenden", 0, "ann(at)site.org"),
    ("ann @ site . org", 0, "ann @ site . org"),
    ("ann\u200b@site\u200b.org", 0, "ann\u200b@site\u200b.org"),
    ("écrire à аnn＠sitе．org svp", 0, "аnn＠sitе．org"),
    ("card ４１１１ 1111 1111 1111!", 2, "４１１１ 1111 1111 1111"),
    ("card 4111 1l11 1I11 1111!", 2, "4111 1l11 1I11 1111"),
    ("card four one one one, one one one one, one one one one, one one one one.", 2, "four one one one, one one one one, one one one one, one one one one"),
    ("ruf plus vier neun drei null eins zwei drei vier fünf sechs an", 3, "plus vier neun drei null eins zwei drei vier fünf sechs"),
    ("host one nine two dot one six eight dot zero dot one up", 1, "one nine two dot one six eight dot zero dot one"),
    ("host 192 dot 168 dot 0 dot 1 up", 1, "192 dot 168 dot 0 dot 1"),
])
def test_disguised_identifiers_map_back_to_their_source(text, kind, hidden):
    start = text.index(hidden)
    assert list(P.disguised_spans(text, list(P.plain_spans(text)))) == [(start, kind, start + len(hidden))]


@pytest.mark.parametrize("text", CLEAN)
def test_clean_prose_stays_clean(text):
    assert [*P.plain_spans(text), *P.disguised_spans(text, [])] == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a.", " ", "at ", "one ", "dot ", "@", "+1 ", "1 ", "(", "é", ".@", "a-"])
def test_long_texts_take_linear_time(unit):
    text = unit * (1_000_000 // len(unit))
    start = time.perf_counter()
    plain = list(P.plain_spans(text))
    list(P.disguised_spans(text, plain))
    assert time.perf_counter() - start < 20


def test_column_of_spans(spark):
    rows = [(1, None), (2, ""), (3, "é ann@site.org and bob [at] site.org"), (3, "é ann@site.org and bob [at] site.org")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, spans int")
    found = [[tuple(s) for s in r[0]] for r in docs.orderBy("doc_id").select(P.personal_data(docs.text)).collect()]
    assert found == [[], [], *[[(2, 14, "email", False), (19, 36, "email", True)]] * 2]
    assert docs.limit(0).select(P.personal_data(docs.text)).count() == 0


def test_report_of_a_table(spark, tmp_path):
    texts = [None, "ann@site.org, +49 30 1234567 and 10.0.0.1", "bob [at] site.org or 4111 1111 1111 1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in P.document_personal_data(spark, str(tmp_path)).collect():
        plain = sorted(reference(texts[r.doc_id] or ""))
        listed = ",".join(f"{P.KINDS[k]}:{s}:{e}" for s, k, e in plain)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == kind for s in plain) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.spans == (listed if r.doc_id < 2 else f"email:0:17,{listed}")
