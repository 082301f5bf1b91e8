"""Documents as files of JSON lines: one object on each line, in one folder for each created year.

Reading gives back exactly what was written: times to the microsecond, NaN and infinite coordinates (as text, which JSON has no numbers
for), empty lists beside missing ones.  Files may have been edited or damaged.  Field order doesn't matter, unknown fields are passed
over and absent ones are NULL; a line that can't be a document is set aside whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schemas import DOCUMENT_SCHEMA

OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
BROKEN = "_broken"
NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the documents as text files under ``created_year=<year>`` folders."""
    line = F.to_json(F.struct(*DOCUMENT_SCHEMA.fieldNames()), OPTIONS)
    docs.select(line.alias("value"), F.year("created_date").alias("created_year")).write.partitionBy("created_year").text(path)


def _json_type(field: str) -> Column:
    """The type of a field as JSON has it: NULL if it is absent, VOID for null."""
    return F.schema_of_variant(F.try_variant_get("json", f"$.{field}", "variant"))


def _fits(field: T.StructField) -> Column:
    """Whether a present value has the field's own type.  Conversions that a lenient reader makes, such as 5 to '5', don't count."""
    found = _json_type(field.name)
    if isinstance(field.dataType, T.DoubleType):
        ok = found.rlike("^(BIGINT|DOUBLE|DECIMAL.*)$") | F.try_variant_get("json", f"$.{field.name}", "string").isin(*NOT_FINITE)
    else:
        ok = found.isin({T.LongType: ["BIGINT"], T.ArrayType: ["ARRAY<STRING>", "ARRAY<VOID>"]}.get(type(field.dataType), ["STRING"]))
    return F.coalesce(ok | (found == "VOID"), F.lit(True))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its ``file``, ``line``, the ``document`` in it, and a ``reason`` if it is unusable: ``no_object``, ``no_integer_id`` or
    ``wrong_type`` with the field's name."""
    schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField(BROKEN, T.StringType())])
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    parsed = lines.withColumns({
        "json": F.try_parse_json("line"),
        "document": F.from_json("line", schema, OPTIONS | {"columnNameOfCorruptRecord": BROKEN})})
    wrong = F.coalesce(*[F.when(~_fits(f), f"wrong_type {f.name}") for f in DOCUMENT_SCHEMA.fields])
    reason = (F.when(~F.coalesce(F.schema_of_variant("json").startswith("OBJECT<"), F.lit(False)), "no_object")
              .when(~F.coalesce(_json_type("_id") == "BIGINT", F.lit(False)) | F.col("document._id").isNull(), "no_integer_id")
              .otherwise(F.coalesce(wrong, F.when(F.col(f"document.{BROKEN}").isNotNull(), "wrong_type"))))
    return parsed.select("file", "line", "document", reason.alias("reason"))


def usable_documents(lines: DataFrame) -> DataFrame:
    return lines.where("reason IS NULL").select(*[F.col(f"document.{name}") for name in DOCUMENT_SCHEMA.fieldNames()])


def unusable_lines(lines: DataFrame) -> DataFrame:
    return lines.where("reason IS NOT NULL").select("file", "line", "reason")
