import re
from collections import Counter, defaultdict

from affectlake.llm.collocations import mine_collocations, top_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least):
    """Every phrase with plain counters: {(lang, phrase): (a, l, r, n, score)}."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        seen = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                seen.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        longer = Counter()
        for p, c in seen.items():
            if len(p) == 3 and c >= least:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], c)
        for p, a in seen.items():
            if len(p) == 1 or a < least or (len(p) == 2 and longer[p] * 100 >= 50 * a and longer[p]):
                continue
            score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            found[lang, " ".join(p)] = (a, seen[p[:k]], seen[p[k:]], n, score)
    return found


def mined(df, least):
    return {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in mine_collocations(df, least).collect()}


def test_equals_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    expected = brute_force(rows, 10)
    assert mined(docs, 10) == expected
    top = top_collocations(spark, sf001).collect()
    for lang in {r.lang for r in top}:
        order = sorted((-v[4], -v[0], p.encode()) for (where, p), v in expected.items() if where == lang)[:2000]
        got = sorted((r for r in top if r.lang == lang), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(order) + 1))
        assert [(-r.score, -r.a, r.phrase.encode()) for r in got] == order


def test_odd_texts(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(passage, "en"), (passage, "en"), (passage + " more", "en"), ("ha ha ha ha ha ha", "en"), ("a b. a b, a\tB\n a  b", None),
            ("a b", "und"), (None, "en"), ("", None), (" .,; ", "fr"), ("Été x Été x", "fr"), ("x y z x y z", "fr")]
    df = spark.createDataFrame([(*r, "kept out", 1) for r in rows], "text string, lang string, phrase string, n int")
    for least in (1, 2, 3):
        assert mined(df, least) == brute_force(rows, least)
    words = {r.phrase: r.passage_words for r in mine_collocations(df, 2).collect()}
    assert words["w5 w6 w7"] == 40 and words["a b"] == 2


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
