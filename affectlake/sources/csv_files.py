"""Read CSV exports with declared column types and set damaged rows apart.

Nothing is inferred from the data.  Columns are matched by the names in the
header, so their order and extra columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affectlake.functions.parsing import numeric_text_with_infinity
from affectlake.operators.trials import require_columns
from affectlake.plans.output import persist_result, write_table
from affectlake.sources.tables import DECLARED, table_path

#: Texts that data frame libraries write or read as a missing value.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")
_RAW = "_damaged_row"


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return numeric_text_with_infinity(text).cast(kind)
    return F.trim(text).try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, several_lines: bool = False) -> DataFrame:
    """The rows of CSV files with a header, and ``problems``: why a row is damaged, null for a sound one.

    Missing tokens become null.  With a schema the result has its columns, in its
    order; a column that the files lack is an error.  A value that its type can't
    hold is null and named in ``problems``; a row with too few or too many fields
    is ``malformed`` and kept as text in ``raw``.  Without a schema all columns
    are texts; a column without a name, as a saved row index has, is left out.

    ``several_lines`` allows line ends inside quotes, but then one task reads a
    whole file.
    """
    options = {"header": True, "multiLine": several_lines, "escape": '"', "mode": "PERMISSIVE"}
    names = spark.read.options(**options).csv(path).columns
    for c in (schema.fieldNames() if schema else []):
        if isinstance(schema[c].dataType, (T.StructType, T.MapType, T.ArrayType)):
            raise ValueError(f"{c}: CSV holds no nested values")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*names, _RAW]])
    # Rows with too few or too many fields are only noticed while all columns are read.
    rows = spark.read.options(**options, columnNameOfCorruptRecord=_RAW, columnPruning=False).schema(texts).csv(path)
    fields = schema.fields if schema else [T.StructField(c, T.StringType()) for c in names if not c.startswith(("_c", "Unnamed:"))]
    require_columns(rows, [f.name for f in fields])
    known = {f.name: F.when(~F.trim(F.col(f"`{f.name}`")).isin(*MISSING), F.col(f"`{f.name}`")) for f in fields}
    typed = {f.name: _typed(known[f.name], f.dataType) for f in fields}
    wrong = F.array_compact(F.array(F.when(F.col(_RAW).isNotNull(), F.lit("malformed")), *[
        F.when(known[f.name].isNotNull() & typed[f.name].isNull(), F.lit(f.name)) for f in fields]))
    return rows.select(*[typed[f.name].alias(f.name) for f in fields],
                       F.when(F.size(wrong) > 0, wrong).alias("problems"), F.col(_RAW).alias("raw"))


def import_csv(spark: SparkSession, path: str, folder: str, name: str, several_lines: bool = False) -> DataFrame:
    """Turn CSV exports into the table ``name`` of ``folder``, which all jobs can then read.

    Damaged rows go to the table ``<name>_damaged`` beside it, with their
    problems.  Fails if one of the tables exists.  Returns one row: ``n_rows`` and
    ``n_damaged``.
    """
    given = persist_result(spark, read_csv(spark, path, DECLARED.get(name), several_lines), "import_csv", name)
    write_table(given.where("problems is null").drop("problems", "raw"), table_path(folder, name))
    write_table(given.where("problems is not null"), table_path(folder, f"{name}_damaged"))
    return given.agg(F.count_if(F.col("problems").isNull()).alias("n_rows"), F.count_if(F.col("problems").isNotNull()).alias("n_damaged"))
