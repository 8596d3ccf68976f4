"""Encoding against the SentencePiece library itself, whole and in chunks, and the way back."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from quarry.llm import pieces

ODD = ["", " ", "a  b", " a\n\n b\t", "日本語é\x00𝒳", "▁x ▁", "<s>", "x" * 300, "x\u2028y \x85z", "ab" * 400, "   lead   trail   ", "a" + " " * 200 + "b", None, "the same", "the same"]


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


def library_ids(model, text):
    return None if text is None else SentencePieceProcessor(model_file=model).encode(text)


@pytest.mark.parametrize("chunk_chars", [64, 200_000])
def test_ids_equal_the_librarys_whole_and_in_chunks(spark, model, chunk_chars):
    random.seed(5)
    # Random strings made up for the test, with and without spaces.
    texts = ODD + ["".join(random.choices("etaoin shrdlu\n.", k=900)), "".join(random.choices("etaoinshr", k=700))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: r for r in pieces.encode(docs, model, chunk_chars=chunk_chars).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert found[i].ids == library_ids(model, t), repr(t)
        assert (found[i].text, found[i].key) == (t, "kept")


def test_repeated_rows_and_null_ids_stay(spark, model):
    docs = spark.createDataFrame([(None, "b" * 500), (None, "b" * 500), (1, None), (1, "x")], "doc_id long, text string")
    assert pieces.encode(docs, model, chunk_chars=100).count() == 4
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_decoding_restores_the_text(spark, model):
    texts = [t for t in ODD if t is None or "▁" not in t]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    back = pieces.decode(pieces.encode(docs, model), model)
    assert back.filter(~back.text.eqNullSafe(back.decoded)).count() == 0


def test_decoding_needs_no_python_worker(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rows = [(library.encode("a é 字"),), ([],), (None,)]
    back = pieces.decode(spark.createDataFrame(rows, "ids array<int>"), model)
    assert [r.decoded for r in back.collect()] == ["a é 字", "", None]
    assert "MapInArrow" not in back._jdf.queryExecution().executedPlan().toString()


def unigram_model(path):
    """A small unigram vocabulary written by hand."""
    m = sentencepiece_model_pb2.ModelProto()
    m.trainer_spec.model_type = 1
    m.normalizer_spec.name = "identity"
    m.normalizer_spec.remove_extra_whitespaces = False
    rows = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    rows += [(c, -6.0 - i / 7, 1) for i, c in enumerate("▁abcde")]
    rows += [("ab", -6.3, 1), ("abc", -9.1, 1), ("▁a", -5.2, 1), ("cde", -7.7, 1), ("bcd", -7.1, 1), ("de", -8.05, 1), ("▁▁", -7.4, 1)]
    for piece, score, kind in rows:
        m.pieces.add(piece=piece, score=score, type=kind)
    with open(path, "wb") as f:
        f.write(m.SerializeToString())
    return path


def test_unigram_paths_have_the_best_score(spark, scratch):
    model = unigram_model(os.path.join(scratch, "tiny.model"))
    random.seed(3)
    texts = ["".join(random.choices("abcde ", k=n)) for n in range(1, 150)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    library = SentencePieceProcessor(model_file=model)
    for row in pieces.encode(docs, model, chunk_chars=20).collect():
        score = sum(map(library.get_score, row.ids))
        assert score == pytest.approx(sum(map(library.get_score, library.encode(row.text))), abs=1e-3), row.text
        assert library.decode(row.ids) == row.text


def test_job_on_odd_rows(spark):
    from tests.support import ODD_DIR

    rows = pieces.encode_job(spark, ODD_DIR)
    assert rows.count() == spark.read.parquet(f"{ODD_DIR}/documents.parquet").count()
    assert rows.filter("not restored").count() == 0
