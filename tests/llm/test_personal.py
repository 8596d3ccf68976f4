"""Personal data against plain regular expressions, and accuracy on examples the trees haven't seen."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm import personal

# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", "no digits", "mail a.b@c.example.org, x@y, a@b.c@d.e @x.y", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.256 192.168.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (212) 555-0100 or +49 30 123456", "+1" * 50, "1" * 3000, "1 " * 3000, "ä€𝒳 a@b.co 4111111111111111", "x" * 3000 + "@" + "y." * 900, "1.1.1.1@1.1.1.1",
]


def plain(text):
    found = []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, good in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal.luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text or "") if good(m)]
    return sorted(found, key=lambda s: (s[1], personal.KINDS.index(s[0])))


@pytest.fixture(scope="module")
def trained(spark):
    return personal.train(spark.createDataFrame([("Some words of a passage, and then more of them.",)] * 5 + [(None,)], "text string"))


def test_base_spans_equal_plain_patterns():
    random.seed(4)
    pieces = ["a", "b-c", "@", ".", "1", "23", "255", "+", " ", "-", "(", ")", "4111111111111111", "x.y", "é", "\n"]
    for text in TEXTS + ["".join(random.choices(pieces, k=40)) for _ in range(3000)]:
        assert personal.base_spans(text or "") == plain(text), text


def test_added_spans(trained):
    found = lambda text: {text[a:b] for _, a, b, base in personal.spans(text, *trained) if not base}
    assert found("please call (212) 555-0100 today") == {"(212) 555-0100"}
    assert any("jane at sample dot com" in x for x in found("email jane at sample dot com now"))
    assert found("order 4111111111111112 of 2024-05-06, version 10.2.300.4") == set()


def test_numbers_next_to_each_other(trained):
    # Numbers made up for the test.
    found = lambda text: [text[a:b] for _, a, b, _ in personal.spans(text, *trained)]
    assert found("paid with card 4111 1111 1111 1111 12/27 today") == ["4111 1111 1111 1111"]
    assert found("call 212-555-1234 212-555-5678 today") == ["212-555-1234", "212-555-5678"]


def test_spelt_addresses_in_capitals():
    # Addresses made up for the test.
    for text in ("write to jane (AT) sample (DOT) com", "WRITE TO JANE AT SAMPLE DOT COM"):
        assert any(kind == "email" and text[a:b].lower().startswith("jane") for kind, a, b in personal.candidates(text)), text


def test_unseen_examples(trained):
    trees, threshold = trained
    r, right, total = random.Random(99), 0, 0
    for _ in range(600):
        kind, lead, value, wanted = personal.example(r)
        text = f"the words {lead}{value} and more"
        hits = [s for s in personal.spans(text, trees, threshold) if s[1] < text.index(" and more") and s[2] > 10 + len(lead)]
        right, total = right + (bool(hits) == wanted), total + 1
    assert right / total > 0.85


def test_columns_and_redaction(spark, trained):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = personal.find(docs, *trained, to="found").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r.found if s["base"]] for r in found] == [plain(t) for t in TEXTS]
    clean = {r.doc_id: r for r in personal.redact(docs, *trained).collect()}
    assert clean[10].text == "ä€𝒳 <EMAIL> <CARD>" and clean[10].spans == "kept"
    assert clean[0].text is None and clean[2].text == "no digits" and clean[12].text == "<EMAIL>"


def test_job_on_odd_rows(spark):
    from tests.support import ODD_DIR

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{ODD_DIR}/documents.parquet").collect()}
    rows = personal.personal_data_job(spark, ODD_DIR).collect()
    for r in rows:
        if r.doc_id is not None and "," not in r.spans:
            want = plain(texts[r.doc_id])
            if r.base_sha256 == hashlib.sha256(b"").hexdigest():
                assert r.n_email + r.n_ip + r.n_card + r.n_phone == 0
            elif len(want) == 1:
                assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
    assert np.sum([r.n_email for r in rows]) > 0
