import random
import re

from affectlake.llm.line_frequency import filter_by_line_frequency, without_lines

WORD = r"[^\x20\x09-\x0D]+"


def counts_by_hand(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_text_counts_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["a", "é#", "ß", "longer-than-eight", "*|<>", "\n", "\n", " \n", "\t", "  ", "\r\n", "x y\n", "x y\n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", "\n", "a\na", "a\na ", "日本語 日本語"]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: r for r in filter_by_line_frequency(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_by_hand(t), repr(t)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_common_lines_of_a_host_deplete_documents(spark):
    rng = random.Random(4)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = "Home | About us | " + prose(60)
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{prose(20 if i < 10 else 200)}", "a") for i in range(30)]
    rows += [(100 + i, f"{menu}\n{prose(20)}", None) for i in range(5)]
    rows += [(200 + i, rows[15][1].replace(menu.upper(), "own line " + prose(50)) if i == 0 else None, "b") for i in range(1)]
    rows += [(300 + i, rows[-1][1], "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = filter_by_line_frequency(docs)
    got = {r.doc_id: r for r in verdicts.collect()}
    assert [got[i].kept for i in range(30)] == [False] * 10 + [True] * 20
    assert all(got[100 + i].kept for i in range(5)), "few documents of this host hold the line"
    assert all(got[i].kept for i in got if i >= 200), "copies alone do not make a line common"
    texts = {r.doc_id: r.text for r in without_lines(docs, verdicts).collect()}
    assert set(texts) == {i for i in got if got[i].kept}
    assert texts[12] == rows[12][1].split("\n")[1] and texts[101] == rows[31][1]


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x")], "doc_id long, text string, source string")
    assert [r.doc_id for r in filter_by_line_frequency(docs).collect()] == [None, None]
    assert filter_by_line_frequency(docs.limit(0)).count() == 0
