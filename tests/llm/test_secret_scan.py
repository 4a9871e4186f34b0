"""All credentials in these tests are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from affectlake.llm.rule_automaton import Rule, RuleAutomaton
from affectlake.llm.secret_scan import COMMON_RULES, SERVICE_RULES, document_secrets, find_secrets

#: The same rules for Python's own engine; the last group is what must be long enough.
PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    ("access", re.compile("AKIA([A-Z0-9]+)"), 14),
    ("hex", re.compile("([0-9a-f]+)"), 16),
    ("github", re.compile("gh[oprsu]_([A-Za-z0-9]+)"), 36),
    ("slack", re.compile("xox[abeoprs]-([A-Za-z0-9-]+)"), 20),
    ("google", re.compile("AIza([A-Za-z0-9_-]+)"), 35),
    ("web_token", re.compile("eyJ([A-Za-z0-9_.-]+)"), 40),
    ("private_key", re.compile("-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----([A-Za-z0-9+/=\n\r]+)"), 64),
]


def plain_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, rule, least) in enumerate(PLAIN)
             for m in rule.finditer(re.sub("[ſK]", "?", text or "")) if len(m[m.lastindex]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def random_texts(count):
    pick = random.Random(5)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "sec", "AKIA", "AKI", '"', "'", " ", "  ", ":", "=", "==", "é", "😀",
             "ſecret", "toKen", "\n", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----", "ghp_", "xoxb-", "AIza", "eyJ", ".", "-"]
    alphabets = ["0123456789abcdef", "ABCXYZ019", "abcXYZ-_.=+/", "0"]
    for _ in range(count):
        yield "".join(pick.choice(parts) if pick.random() < .6 else
                      "".join(pick.choices(pick.choice(alphabets), k=pick.choice([1, 3, 12, 16, 40, 700])))
                      for _ in range(pick.randrange(14)))


def test_equals_plain_rules(spark):
    texts = [None, "", *random_texts(3000), "x" * 300_000 + " token=" + "a" * 300_000, "password" + " " * 5000 + "=abcdefabcdefabcdef"]
    df = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(df).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 1000


def test_whole_table(spark, sf001):
    base = {r.kind for r in COMMON_RULES}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        digest = hashlib.sha256(",".join(s for s in listed if s.split(":")[0] in base).encode()).hexdigest()
        kinds = [k for k, _, _ in spans]
        assert tuple(r) == (r.doc_id, kinds.count("assign"), kinds.count("access"), kinds.count("hex"), digest, ",".join(listed))


def test_repeated_and_null_ids(spark):
    text = "secret: " + "q" * 12
    df = spark.createDataFrame([(1, text), (1, "none"), (None, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.spans)) for r in find_secrets(df).collect()) == [("1", 0), ("1", 1), ("None", 1)]
    assert find_secrets(df.limit(0)).count() == 0


def test_no_two_states_are_alike():
    automaton = RuleAutomaton(COMMON_RULES + SERVICE_RULES[:2])
    table = automaton.table.reshape(-1, automaton.width) // automaton.width
    apart = (automaton.tails[:, None] != automaton.tails).any(axis=2)
    while True:
        more = apart.copy()
        for column in table.T:
            more |= apart[np.ix_(column, column)]
        if (more == apart).all():
            break
        apart = more
    assert (apart | np.eye(len(apart), dtype=bool)).all()


@pytest.mark.parametrize("rule", [Rule("open", "a[ab]*c|b", "[b]", 1), Rule("group", "(a", "[b]", 1), Rule("wide", "é", "[b]", 1)])
def test_rules_that_cannot_be_read(rule):
    with pytest.raises(ValueError):
        RuleAutomaton((rule,))
