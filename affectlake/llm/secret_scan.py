"""Find passwords, keys and tokens that were left in texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.rule_automaton import BREAK, Rule, RuleAutomaton
from affectlake.llm.tables import batch, in_tasks, read_table
from affectlake.llm.words import text_slices

#: A named value, a cloud access key and a long hexadecimal number.
COMMON_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
#: Keys that well-known services mark with a prefix, and private keys in PEM form.
SERVICE_RULES = (
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("web_token", "eyJ", "[A-Za-z0-9_.-]", 40),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]", 64),
)
_SPANS = "array<struct<kind:string,start:long,end:long>>"


def _scan(automaton: RuleAutomaton, kinds: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text, rules, starts, ends = [], [], [], []
            for row, data, offsets in text_slices(b.column("text")):
                joined = np.insert(data, offsets[1:], BREAK)
                found = np.array(automaton.matches(joined), np.int64).reshape(-1, 3)
                if len(found):
                    begins = offsets[:-1] + np.arange(len(offsets) - 1)
                    owner = np.searchsorted(begins, found[:, 0], side="right") - 1
                    characters = np.append(0, np.cumsum((joined & 0xC0) != 0x80))
                    first = characters[begins[owner]]
                    text.append(row + owner)
                    rules.append(found[:, 1])
                    starts.append(characters[found[:, 0]] - first)
                    ends.append(characters[found[:, 2]] - first)
            text, rules, starts, ends = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (text, rules, starts, ends))
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()).take(pa.array(rules)), pa.array(starts), pa.array(ends)], ["kind", "start", "end"])
            limits = np.searchsorted(text, np.arange(len(b) + 1)).astype(np.int32)
            yield batch(id=b.column("id"), spans=pa.ListArray.from_arrays(pa.array(limits), spans))
    return run


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = COMMON_RULES + SERVICE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """List the places in each text that one of the rules matches.

    Each rule matches from left to right without overlaps, as long as its tail
    goes on; matches of different rules may overlap.  Returns one row for each
    document: its id and ``spans`` with kind, start and end (characters, end
    exclusive), by start, then in the order of the rules.

    Null and empty texts have no spans.  Null and repeated ids keep their rows;
    other columns are ignored.  Texts are read whole, whatever their length.
    """
    automaton = RuleAutomaton(tuple(rules))
    kind = docs.schema[id_col].dataType.simpleString()
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return in_tasks(given, _scan(automaton, [r.kind for r in rules]), f"id {kind}, spans {_SPANS}") \
        .withColumnRenamed("id", id_col)


def _listed(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the common kinds, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    common = F.filter("spans", lambda s: s["kind"].isin(*[r.kind for r in COMMON_RULES]))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_listed(common), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
