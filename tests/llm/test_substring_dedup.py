import hashlib
import random
import re

from affectlake.llm.substring_dedup import passage_dedup_digest, remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string, n_words int"


def by_hand(rows, length):
    """Mark words window by window, in document order."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, kept = set(), {}
    for i in sorted(words):
        w = words[i]
        gone = [False] * len(w)
        for s in range(len(w) - length + 1):
            window = tuple(w[s:s + length])
            if window in seen:
                gone[s:s + length] = [True] * length
            seen.add(window)
        kept[i] = [x for x, g in zip(w, gone, strict=True) if not g]
    return words, kept


def test_equals_window_by_window_removal(spark):
    rng = random.Random(5)
    vocabulary = ["a", "bb", "é", "longer-than-eight-bytes", "x" * 9, " ", "c."]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 30]))] for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [w for _ in range(rng.randrange(6)) for w in rng.choice(passages)]
        for k in range(len(parts)):
            if rng.random() < 0.04:
                parts[k] = str(rng.random())
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t ", "\r\n"]) for w in parts)))
    rows += [(500, None), (501, ""), (502, "  \n"), (503, "a " * 3000)]
    for length in (4, 20):
        words, kept = by_hand(rows, length)
        docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(5)
        got = {r.doc_id: r for r in remove_repeated_passages(docs, length).collect()}
        assert len(got) == len(rows)
        for i, _ in rows:
            assert re.findall(r"[^\x20\x09-\x0D]+", got[i].text or "") == kept[i], i
            assert (got[i].n_words, got[i].n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert got[500].text is None and got[502].text == "  \n"


def test_separators_of_kept_words_stay(spark):
    passage = " ".join(f"w{i}" for i in range(8))
    docs = spark.createDataFrame([(1, passage), (2, f"one\n\ntwo\t{passage}\nthree\n")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs, 8).collect()}
    assert got == {1: passage, 2: "one\n\ntwo\tthree\n"}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 25), (1, 25)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_digest_of_a_table(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(25))
    spark.createDataFrame([(1, text), (2, "x\n" + text), (3, None)], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in passage_dedup_digest(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in ((1, text), (2, "x"), (3, ""))}


def test_rows_that_share_an_id_keep_their_own_words(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(50)) for x in "ab")
    rows = [(0, a), (1, a), (1, b), (1, b), (None, b + " " + a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text.strip(), r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == sorted([("0", "", 50), ("1", "", 50), ("1", "", 50), ("1", "", 50), ("None", b + " " + a, 0)])
    got = sorted((str(r.doc_id), r.text.strip()) for r in remove_repeated_passages(docs.where("doc_id is not null")).collect())
    assert got == sorted([("0", a), ("1", ""), ("1", b), ("1", b)])
