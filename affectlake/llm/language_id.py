"""Language identification by interpolated Kneser-Ney models of characters.

Each language has a model of the letters in its words.  A run of up to four
characters is packed into a 64-bit number, 16 bits each, and the models are
sorted arrays of those numbers, so that a run's context and its shorter forms
are shifts and masks.  A text gets the language whose model needs the fewest bits
a letter.  Models too large for every task to hold stay a table of counts, which
the runs of the texts are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.quality_classifier import held_out
from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.words import WordTable, word_tables
from affectlake.plans.output import persist_result

_ORDER = 4
_SYMBOL = np.uint64(16)
_DISCOUNT = 0.75
_ALPHABET = 2**16
UNKNOWN = "und"


def _runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of four ending at each letter and word end, and the word of each.

    Only letters count, in lower case.  Words without letters have no runs.
    """
    text = np.frombuffer((b"\n".join(words) + b"\n").decode().lower().encode("utf-32-le"), "<u4")
    kinds, which = np.unique(text, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds.tolist()])[which]
    ends = text == 10
    word = np.cumsum(ends) - ends
    keep = letter | ends
    text, word, ends = text[keep], word[keep], ends[keep]
    empty = ends & np.append(True, ends[:-1])
    text, word, ends = text[~empty], word[~empty], ends[~empty]
    symbol = np.where(ends, 0, text % (_ALPHABET - 1) + 1).astype(np.uint64)
    begins = np.append(True, ends[:-1])[:len(ends)]
    place = np.arange(len(text)) - np.maximum.accumulate(np.where(begins, np.arange(len(text)), 0))
    code = symbol.copy()
    for k in range(1, _ORDER):
        before = np.append(np.zeros(min(k, len(symbol)), np.uint64), symbol[:-k])[:len(symbol)]
        code |= np.where(place >= k, before, np.uint64(0)) << np.uint64(16 * k)
    return code, word


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, values, len(distinct))


def _look_up(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, sought), max(0, len(keys) - 1))
    found = keys[at] == sought if len(keys) else np.zeros(len(sought), bool)
    return found, values[at] if len(keys) else np.zeros(len(sought))


@dataclass
class CharacterModel:
    """Sorted runs with their probabilities, and sorted contexts with the share left to shorter runs."""

    runs: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, code: np.ndarray, count: np.ndarray) -> CharacterModel:
        """From counts of the longest runs; shorter ones count the different characters before them."""
        levels = [(code, count.astype(float))]
        for k in range(_ORDER - 1, 0, -1):
            shorter = levels[0][0] & np.uint64(2 ** (16 * k) - 1)
            levels.insert(0, _sums(shorter, np.ones(len(shorter))))
        model = cls()
        for keys, n in levels:
            context = keys >> _SYMBOL << _SYMBOL
            group, total = _sums(context, n)
            kinds = _sums(context, np.ones(len(n)))[1]
            at = np.searchsorted(group, context)
            left = _DISCOUNT * kinds / total
            model.contexts.append((group, left))
            model.runs.append((keys, (n - _DISCOUNT) / total[at] + left[at] * model.probability(keys, len(model.runs))))
        return model

    def probability(self, code: np.ndarray, order: int = _ORDER) -> np.ndarray:
        p = np.full(len(code), 1 / _ALPHABET)
        for k in range(order):
            keys = code & np.uint64(2 ** (16 * (k + 1)) - 1)
            known, value = _look_up(*self.runs[k], keys)
            seen, left = _look_up(*self.contexts[k], keys >> _SYMBOL << _SYMBOL)
            p = np.where(known, value, np.where(seen, left, 1.0) * p)
        return p


def _distinct_words(table: WordTable) -> tuple[np.ndarray, list[bytes]]:
    """The number of each word among the distinct ones, and those."""
    _, example, which = np.unique(table.hashes(), return_index=True, return_inverse=True)
    raw = table.data.tobytes()
    return which, [raw[a:b] for a, b in zip(table.start[example].tolist(), table.end[example].tolist(), strict=True)]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        langs = b.column("lang").dictionary_encode()
        names, own = langs.dictionary, langs.indices.to_numpy()
        held: list[tuple[np.ndarray, ...]] = []
        for row, table in word_tables(b.column("text")):
            which, words = _distinct_words(table)
            lang = own[row:row + len(table.n_words)][table.text_of_word()]
            code, word = _runs(words)
            order = np.searchsorted(word, np.arange(len(words) + 1))
            for k in np.unique(lang).tolist():
                n = np.bincount(which[lang == k], minlength=len(words))
                runs, count = _sums(code, np.repeat(n, np.diff(order)))
                held.append((np.full(len(runs), k), runs, count))
        for k in range(len(names)):
            parts = [(r, c) for g, r, c in held if len(g) and g[0] == k]
            if parts:
                runs, count = _sums(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                some = count > 0
                yield batch(lang=pa.array([names[k].as_py()] * int(some.sum()), pa.string()), run=runs[some].view(np.int64),
                            n=count[some].astype(np.int64))


def fit_languages(docs: DataFrame, most_runs: int = 2_000_000, text_col: str = "text",
                  lang_col: str = "lang") -> dict[str, CharacterModel] | DataFrame:
    """What :func:`identify_languages` needs to know of each language of ``docs``, from all its texts.

    Up to ``most_runs`` counted runs make one model for each language.  More are
    returned as the written table of all counts: ``lang``, ``run`` and ``n``.
    Rows without a language or text teach nothing.
    """
    texts = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = persist_result(docs.sparkSession, in_tasks(texts, _count_runs, "lang string, run long, n long").groupBy(
        "lang", "run").agg(F.sum("n").alias("n")), "languages", "runs")
    if counts.count() > most_runs:
        return counts
    models = {}
    for lang, own in counts.toPandas().groupby("lang"):
        code = own["run"].to_numpy().view(np.uint64)
        order = np.argsort(code)
        models[str(lang)] = CharacterModel.fit(code[order], own["n"].to_numpy()[order])
    return models


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of each text, how often it has them, and its letters."""
    for b in batches:
        for row, table in word_tables(b.column("text")):
            which, words = _distinct_words(table)
            code, word = _runs(words)
            edges = np.searchsorted(word, np.arange(len(words) + 1))
            size = np.diff(edges)[which]
            ends = np.cumsum(size)
            found = code[np.repeat(edges[which] - ends + size, size) + np.arange(size.sum())]
            place = np.append(0, ends)[table.first]
            own = [np.unique(found[i:j], return_counts=True) for i, j in zip(place, place[1:], strict=False)]
            yield batch(id=b.column("id").slice(row, len(own)), known=b.column("known").slice(row, len(own)), letters=np.diff(place).astype(np.int64),
                        runs=pa.array([r.view(np.int64) for r, _ in own], pa.list_(pa.int64())),
                        times=pa.array([n for _, n in own], pa.list_(pa.int64())))


def _bits_of_runs(counts: DataFrame, sought: DataFrame) -> DataFrame:
    """The bits that each language, in order of their names, needs for each ``run`` of ``sought``.

    Gives the probabilities of :class:`CharacterModel`, from the shortest runs to the longest.
    """
    def kept(df: DataFrame, part: str) -> DataFrame:
        return persist_result(counts.sparkSession, df, "languages", part)

    def end(k: int):
        return F.col("run").bitwiseAND(F.lit(2 ** (16 * k) - 1 if k < _ORDER else -1))

    context = F.col("run").bitwiseAND(F.lit(-_ALPHABET)).alias("context")
    levels = [counts]
    for k in range(_ORDER - 1, 0, -1):
        levels.insert(0, kept(levels[0].select("lang", end(k).alias("run")).groupBy("lang", "run").agg(F.count("*").alias("n")), "level"))
    chance = counts.select("lang").distinct().select("lang", F.lit(0).cast("long").alias("shorter"), F.lit(1 / _ALPHABET).alias("p"))
    for k, level in enumerate(levels, 1):
        contexts = level.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        wanted = sought.select(end(k).alias("run")).distinct().select("run", context, end(k - 1).alias("shorter"))
        known = wanted.join(chance, "shorter").join(contexts, ["lang", "context"], "left").join(level, ["lang", "run"], "left")
        p = F.coalesce((F.col("n") - _DISCOUNT) / F.col("total"), F.lit(0.0)) \
            + F.coalesce(_DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0)) * F.col("p")
        chance = kept(known.select("lang", F.col("run").alias("shorter"), p.alias("p")), "chances")
    by_name = F.array_sort(F.collect_list(F.struct("lang", (-F.log2("p")).alias("bits"))))
    return chance.groupBy(F.col("shorter").alias("run")).agg(by_name.getField("bits").alias("bits"))


def _identify_by_table(texts: DataFrame, counts: DataFrame) -> DataFrame:
    spark = texts.sparkSession
    names = sorted(r.lang for r in counts.select("lang").distinct().collect())  # a row for each language
    texts = persist_result(spark, in_tasks(texts, _runs_of_texts, "id long, known string, letters long, runs array<long>, times array<long>")
                           .withColumn("row", F.monotonically_increasing_id()), "languages", "texts")
    pairs = texts.select("row", F.inline(F.arrays_zip(F.col("runs").alias("run"), F.col("times").alias("times"))))
    bits = _bits_of_runs(counts, texts.select(F.explode("runs").alias("run")).distinct())
    sums = pairs.join(bits, "run").groupBy("row").agg(
        *(F.sum(F.col("times") * F.col("bits")[i]).alias(f"bits{i}") for i in range(len(names))))
    each = F.array(*(F.col(f"bits{i}") / F.col("letters") for i in range(len(names))))
    found = texts.select("row", "id", "known", "letters").join(sums.withColumnRenamed("row", "of"), F.col("row") == F.col("of"), "left") \
        .select("id", "known", "letters", F.when(F.col("letters") > 0, each).alias("each")).withColumn("bits", F.array_min("each"))
    odds = F.aggregate("each", F.lit(0.0), lambda total, x: total + F.pow(
        F.lit(2.0), F.least("letters", F.lit(30).cast("long")) * (F.col("bits") - x)))
    best = F.element_at(F.array(*map(F.lit, names)), F.array_position("each", F.col("bits")).cast("int"))
    some = F.col("letters") > 0
    return found.select("id", "known", F.when(some, best).otherwise(UNKNOWN).alias("lang_pred"), F.when(some, 1 / odds).otherwise(0.0).alias("score"), "bits")


def identify_languages(docs: DataFrame, models: dict[str, CharacterModel] | DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", known: Column | None = None) -> DataFrame:
    """The language of each text.

    Returns one row for each input row: the id, ``lang_pred``, ``score`` (the
    chance, from 0 to 1, that it is this language and no other one known) and
    ``bits`` (for each letter).  A text without letters, or a null one, is
    "und" with score 0.  Equal bits go to the first language by name.  Null and
    repeated ids are kept as they are; other columns are ignored.  ``known``, the
    language of texts where it is certain, is passed on under that name for
    :func:`with_rejection` and has no part in the prediction.
    """
    texts = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        (F.lit(None) if known is None else known).cast("string").alias("known"))
    given = [given_id("id").alias(id_col), "lang_pred", "score", "bits", *([] if known is None else ["known"])]
    if isinstance(models, DataFrame):
        return _identify_by_table(texts, models).select(*given)
    names = sorted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, table in word_tables(b.column("text")):
                which, words = _distinct_words(table)
                code, word = _runs(words)
                runs, at = np.unique(code, return_inverse=True)
                edges = np.searchsorted(word, np.arange(len(words) + 1))
                size = np.diff(edges)
                letters = np.append(0, np.cumsum(size[which]))[table.first]
                letters = np.diff(letters)
                bits = np.full((len(letters), max(1, len(names))), np.inf)
                for k, name in enumerate(names):
                    needed = np.append(0, np.cumsum(-np.log2(models[name].probability(runs))[at]))[edges]
                    total = np.diff(np.append(0, np.cumsum(np.diff(needed)[which]))[table.first])
                    bits[:, k] = total / np.maximum(1, letters)
                best = np.argmin(bits, axis=1)
                some = (letters > 0) & bool(names)
                least = bits[np.arange(len(best)), best]
                # Runs of one text are not independent; their evidence is counted for 30 letters at most.
                odds = np.exp2(np.minimum(letters, 30)[:, None] * (least[:, None] - bits)) if names else np.ones(bits.shape)
                yield batch(id=b.column("id").slice(row, len(best)), known=b.column("known").slice(row, len(best)),
                            lang_pred=pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best, some, strict=True)], pa.string()),
                            score=np.where(some, 1 / odds.sum(axis=1), 0.0), bits=pa.array(least, mask=~some))

    return in_tasks(texts, run, "id long, known string, lang_pred string, score double, bits double").select(*given)


def with_rejection(found: DataFrame, share: float = 0.999) -> DataFrame:
    """Add ``accepted``: whether a text needs no more bits than the given share of its language's texts.

    The limit of each language is calibrated on texts ``known`` to be in it and
    lies a tenth above that quantile, so texts in other languages cannot raise
    it, however many there are.  A language without such texts accepts none.
    """
    limits = found.where("bits is not null and known = lang_pred").groupBy("lang_pred").agg(
        (1.1 * F.percentile_approx("bits", share, 10_000)).alias("limit"))
    # The limits are a row for each language, so they can be sent to every task.
    return found.join(F.broadcast(limits), "lang_pred", "left").withColumn(
        "accepted", F.coalesce(F.col("bits") <= F.col("limit"), F.lit(False))).drop("limit", "known")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, by models that have not seen the held-out third."""
    docs = read_table(spark, folder, "documents")
    models = fit_languages(docs.where(~held_out(3, 1)))
    taught = F.when(~held_out(3, 1), F.col("lang"))
    found = persist_result(spark, identify_languages(docs, models, known=taught), "languages")
    return with_rejection(found).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "bits", "accepted")
