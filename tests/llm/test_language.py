"""Language identification: held-out accuracy, and rows without anything to judge."""

import re
import sys
import time

from quarry.llm import language
from tests.support import ODD_DIR, SF_DIR


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(f"{SF_DIR}/documents.parquet").select("doc_id", "lang")
    rows = language.identify_job(spark, SF_DIR).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(None, None, "en"), (1, "", "en"), (2, "123 !?", None), (3, "the cat and the dog", "en"), (4, "le chat et le chien", "fr"), (4, "le chat et le chien", "fr")]
    docs = spark.createDataFrame(rows * 20, "doc_id long, text string, lang string")
    model = language.train(docs)
    found = {r.text: r for r in language.identify(docs, model, score="lang").collect()}
    assert [found[t].lang_pred for t in (None, "", "123 !?")] == ["und"] * 3
    assert found["the cat and the dog"].lang_pred == "en" and found["le chat et le chien"].lang_pred == "fr"
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_job_keeps_every_row(spark):
    assert language.identify_job(spark, ODD_DIR).count() == spark.read.parquet(f"{ODD_DIR}/documents.parquet").count()


def test_numeric_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("the cat", "en"), ("le chat", "fr")] * 20 + [("½ ² ¾ Ⅷ", None), ("9ª", None), ("der" * 1_000_000, None)], "text string, lang string")
    found = {r.text[:9]: r for r in language.identify(docs, language.train(docs)).collect()}
    assert (found["½ ² ¾ Ⅷ"].lang_pred, found["½ ² ¾ Ⅷ"].score) == ("und", 0.0)
    assert found["9ª"].lang_pred != "und" and found["derderder"].lang_pred != "und"


def test_words_are_runs_of_letters_in_every_script():
    signs = "".join(map(chr, range(sys.maxunicode + 1)))
    assert language.letter_words(signs) == "".join(c if c.isalpha() else " " for c in signs.lower()).split()
    assert language.letter_words("a½b ² c_d 9ª É") == ["a", "b", "c", "d", "ª", "é"]


def test_finding_words_takes_little_longer_than_a_plain_pattern():
    text = "plain words of a text " * 20_000

    def seconds(find):
        begin = time.process_time()
        find(text)
        return time.process_time() - begin

    plain = min(seconds(re.compile(r"\w+").findall) for _ in range(3))
    assert min(seconds(language.letter_words) for _ in range(3)) < 6 * plain
