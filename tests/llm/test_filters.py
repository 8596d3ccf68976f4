"""Quality rules, chat formatting and URL filters against plain Python versions."""

import math
import random
import re

from quarry.llm import chats, rules, urls
from tests.support import ODD_DIR


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_python(spark):
    random.seed(6)
    texts = [None, "", " \n\t", "a", "x\n\nx\n x\nx", "é𝒳 \x0b#|*", "a b c d e f g h", "w " * 40, "a\x85b\xa0c"]
    texts += [" ".join(random.choices("abc", k=random.randrange(5, 90))) for _ in range(40)]
    texts += [" ".join(map(str, [*range(20), *range(5, 17), *range(3)]))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    for r in rules.judge(docs).collect():
        c = r.quality.counts
        want = plain_counts(texts[r.doc_id])
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == want, texts[r.doc_id]
        assert r.quality.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.quality.kept and r.quality.base_failed)


def test_limits(spark):
    clean = "the old man and the sea is a short book that he wrote in the year after the war and it was read by all"
    texts = [clean, clean.upper(), " ".join(w + "***" for w in clean.split()), re.sub("[a-z]+", "zzqx", clean) + " b c d"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    broken = {r.doc_id: r.quality.broken for r in rules.judge(docs).collect()}
    assert broken[0] == [] and "capital_share" in broken[1] and "symbols_per_word" in broken[2] and "stop_word_share" in broken[3]


def test_chats_that_begin_longer_ones_are_dropped(spark):
    # Made-up chats.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logged = {1: a[:2], 2: a, 3: a[:3], 4: [("user", "hi"), ("assistant", "no")], 5: a, 6: [("user", "hello")], 7: a[1:3], None: a}
    rows = [(c, i, *t) for c, turns in logged.items() for i, t in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chats.format_chats(table).collect()}
    assert set(found) == {2, 4, 6, 7} and found[2].n_copies == 2 and found[2].n_turns == 4
    assert found[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert found[2].text.endswith("<|im_start|>assistant\n<|im_end|>\n")
    assert chats.format_chats(table.limit(0)).count() == 0 and chats.chats_job(spark, ODD_DIR).count() > 0


def test_chats_equal_a_plain_comparison(spark, monkeypatch):
    """Many short made-up conversations out of few different turns, also when each is dealt out in several stretches."""
    monkeypatch.setattr(chats, "STRETCH", 3)
    draw = random.Random(9)
    logged = {i: [(draw.choice("ua"), draw.choice(["x", "y", None])) for _ in range(draw.randint(1, 9))] for i in range(120)}
    logged |= {i + 120: turns[: draw.randint(1, len(turns))] for i, turns in logged.items()}
    plain = {i: [(role, text or "") for role, text in turns] for i, turns in logged.items()}
    want = {}
    for i, turns in plain.items():
        if not any(other[: len(turns)] == turns and len(other) > len(turns) for other in plain.values()):
            same = [k for k, other in plain.items() if other == turns]
            want[min(same)] = (len(turns), len(same), "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns))
    rows = [(i, 2 * n, *turn) for i, turns in logged.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    got = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in got} == want


def test_other_languages_need_no_stop_words(spark):
    russian = "Старик рыбачил один на своей лодке в море и вот уже восемьдесят четыре дня не поймал ни одной рыбы а мальчик ходил с ним первые сорок дней"
    turkish = "yaşlı adam denizde tek başına balık avlıyordu ve seksen dört gün boyunca bir tek balık tutamamıştı ama çocuk ilk kırk gün onunla birlikte gitmişti"
    docs = spark.createDataFrame([(russian,), (turkish,), (None,), ("a " * 2_000_000,)], "text string")
    assert [r.quality.kept for r in rules.judge(docs).collect()] == [True, True, False, False]
    assert rules.judge(docs.limit(0)).collect() == []


def test_url_ratios_equal_a_plain_version(spark):
    """Each context is smoothed with the next shorter one; the plan joins each length once."""
    draw = random.Random(11)
    seen = [("".join(draw.choices("ab/", k=4)), draw.choice(["allow", "block", "allow", None])) for _ in range(300)]
    table = spark.createDataFrame(seen, "gram string, verdict string")
    totals = {v: sum(w == v for _, w in seen) for v in ("allow", "block")}

    def p(gram, verdict, k):
        if not k:
            return 1 / (len(urls.KNOWN) + 2)
        share = 10 * totals[verdict] / sum(totals.values())
        of = [g for g, v in seen if v == verdict]
        tail = gram[4 - k :]
        return (sum(g[4 - k :] == tail for g in of) + share * p(gram, verdict, k - 1)) / (sum(g[4 - k : 3] == tail[:-1] for g in of) + share)

    found = urls.ratios(table)
    for r in found.collect():
        assert abs(r.ratio - math.log(p(r.gram, "allow", 4) / p(r.gram, "block", 4))) < 1e-9
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2 * urls.ORDER


def test_url_parts_and_rules(spark):
    # Invented addresses.
    want = {
        None: ("", "", None), "": ("", "", None), "no scheme.org/": ("", "", None),
        "http://A.Example.ORG/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1"), "https://example.org/es/": ("example.org", "/es/", "example.org/es/"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/"), "http://b.org": ("b.org", "", None), "http://b.org?/": ("b.org", "", None),
        "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/"), "http://x.com/en/#/fr/": ("x.com", "/en/", None), "http://É.Com/fr/": ("É.com", "/fr/", "com/fr/"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)] * 2, "page_id long, url string, host string")
    rows = urls.judge(pages).collect()
    assert len(rows) == 2 * len(want)
    for r in rows:
        assert (r.host, r.path, r.rule) == want[r.url], r.url
        assert r.verdict == urls.RULES.get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_url_models_read_the_whole_url(spark):
    seen = [f"https://a{i}.org/page?id=news{i}" for i in range(40)] + [f"https://b{i}.com/de/page?buy=pills{i}" for i in range(40)]
    new = ["https://c.net/page?id=news", "https://c.net/page?buy=pills", "c.net/page?id=news", "c.net/page?buy=pills"]
    got = {r.url: r.ratio for r in urls.judge(spark.createDataFrame([(u,) for u in [*seen, *new]], "url string")).collect()}
    assert got[new[0]] > got[new[1]] and got[new[2]] > got[new[3]]


def test_url_models_generalise(spark):
    random.seed(7)
    name = lambda: "".join(random.choices("abcdefgh", k=6))
    seen = [f"http://{name()}.com/{x}/{random.randrange(9999)}" for x in ("fr", "de") for _ in range(300)]
    new = {f"http://{name()}.net/{x}/{random.randrange(9999)}": v for x, v in (("fr", "allow"), ("de", "block")) for _ in range(50)}
    pages = spark.createDataFrame([(u,) for u in [*seen, *new]], "url string")
    got = {r.url: r.verdict for r in urls.judge(pages).collect()}
    assert sum(got[u] == v for u, v in new.items()) >= 90
