"""JSON payloads: text from bytes, permissive decoding, encoding and schema discovery.

Everything here is built from Spark's own JSON expressions (``from_json``, ``to_json``)
and its JSON reader, so the work stays in the JVM and inside whole-stage code
generation where Spark allows it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK_TEXT = r"^\s*$"


def payload_text(value: Column | str = "value") -> Column:
    """Binary payload read as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def decoded_records(text: Column | str, schema: T.StructType) -> Column:
    """An array of records for one JSON payload, following the permissive reader rules.

    * null, empty or blank text and ``[]`` give no record (an empty array or null);
    * an object gives one record, an array of objects one record per element;
    * anything else (malformed text, a bare scalar, an array holding a non-object)
      gives exactly one record with every field null;
    * only the first JSON value is read; trailing content is ignored.

    Values of any JSON type become their compact JSON text in string fields.
    """
    txt = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(txt, T.ArrayType(schema))
    all_null = F.array(
        F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    )
    bad = parsed.isNull() | F.exists(parsed, lambda r: r.isNull())
    return (
        F.when(txt.isNull() | txt.rlike(BLANK_TEXT), F.lit(None))
        .when(bad, all_null)
        .otherwise(parsed)
    )


def decode(
    df: DataFrame,
    schema: T.StructType,
    text: Column | str = "value_text",
    keep: list[str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """One row per decoded record: the ``keep`` columns followed by the schema's fields.

    ``position``, when given, names a column holding the record's 0-based place within
    its message (several records come from one top-level array).
    """
    keep = keep or []
    records = decoded_records(text, schema).alias("_records")
    exploded = df.select(*keep, records).select(
        *keep, F.posexplode("_records").alias("_pos", "_rec")
    )
    cols = [F.col(c) for c in keep]
    if position:
        cols.append(F.col("_pos").alias(position))
    return exploded.select(*cols, *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields])


def is_undecodable(text: Column | str) -> Column:
    """True for non-blank text whose first JSON value is neither an object nor an array of objects."""
    txt = F.col(text) if isinstance(text, str) else text
    # Any struct accepts every object, so this only fails on the shape of the value.
    parsed = F.from_json(txt, T.ArrayType(T.StructType([])))
    return (
        txt.isNotNull()
        & ~txt.rlike(BLANK_TEXT)
        & (parsed.isNull() | F.exists(parsed, lambda r: r.isNull()))
    )


def encode_row(columns: list[str] | None = None, options: dict[str, str] | None = None) -> Column:
    """One compact JSON object per row, fields in column order, null fields left out."""
    cols = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*cols), options or {})


def infer_schema(spark: SparkSession, path: str) -> T.StructType:
    """The merged schema Spark's JSON reader infers over every staged document.

    Field names are case-sensitive in JSON, so ``ID`` and ``id`` are separate fields;
    inference runs with case-sensitive resolution and the session setting is restored.
    """
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        return (
            spark.read.option("samplingRatio", "1.0")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path)
            .schema
        )
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def infer_schema_of_column(df: DataFrame, text: str, staging_path: str | None = None) -> T.StructType:
    """The merged schema Spark's JSON reader infers over a text column, in one pass.

    Spark's reader accepts a dataset of JSON strings, which PySpark exposes only for
    Python RDDs; the JVM reader is called directly so the payloads never leave the JVM
    and are not copied. Where that is unavailable the texts are staged under
    ``staging_path`` and read back. Case-sensitive field names, as in ``infer_schema``.
    ``_corrupt_record`` is a field exactly if ``is_undecodable`` holds for some text.
    """
    spark = df.sparkSession
    undecodable = is_undecodable(text)
    if not df.where(undecodable).isEmpty():
        rest = infer_schema_of_column(df.where(~undecodable), text, staging_path)
        return T.StructType([T.StructField("_corrupt_record", T.StringType()), *[f for f in rest.fields if f.name != "_corrupt_record"]])
    lines = df.where(F.col(text).isNotNull()).select(F.regexp_replace(F.col(text), r"[\r\n]", " ").alias("value"))
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        try:
            jvm = spark.sparkContext._jvm
            strings = getattr(lines._jdf, "as")(jvm.org.apache.spark.sql.Encoders.STRING())
            reader = (
                spark._jsparkSession.read()
                .option("samplingRatio", "1.0")
                .option("columnNameOfCorruptRecord", "_corrupt_record")
            )
            return T.StructType.fromJson(json.loads(reader.json(strings).schema().json()))
        except Exception:
            if staging_path is None:
                raise
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    lines.write.mode("overwrite").text(staging_path)
    return infer_schema(spark, staging_path)


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, Spark type name) for every leaf field; nested structs are walked."""
    out: list[tuple[str, str]] = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, f"{name}."))
        else:
            out.append((name, field.dataType.simpleString()))
    return out


def top_level_types(schema: T.StructType) -> list[tuple[str, str]]:
    """(field, type name) for the top-level fields; structs print their sorted fields."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
