"""Parsing of landed feed lines into typed records, with a quarantine.

A feed line is raw text that should hold one JSON object followed by a
comma.  Each line is parsed once into a VARIANT, which keeps the JSON value
types exactly, and then checked against the fixed schema of its record
kind entirely with JVM expressions:

* lines holding only white space are skipped (neither valid nor quarantined);
* otherwise the trimmed line must begin with one complete JSON object; text
  after it, normally the comma, is ignored;
* every schema field must be present; integer fields hold JSON integers that
  fit their type, ``price`` any JSON number, string fields a string or null;
  nested structs must be objects; unknown fields are ignored;
* an order's ``order_items`` may be missing or null, meaning no items.

Valid lines become typed rows (values as written, no trimming); every other
non-blank line goes to the quarantine with its file, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructType, VariantType)

from shoplens import schemas

KIND_SCHEMAS = {"customers": schemas.CUSTOMER, "products": schemas.PRODUCT, "orders": schemas.ORDER}
"""Record kind (the landing folder name) -> schema of its records."""

OPTIONAL_EMPTY_ARRAYS = {"orders": ("order_items",)}
"""Array fields that may be missing or null in a line, meaning empty."""

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def landing_prefix(kind: str) -> str:
    return f"landing/{kind}/"


def feed_kind(source_file: Column) -> Column:
    """The record kind named by the folder after ``landing/`` in a source path."""
    return F.regexp_extract(source_file, r"(?:^|/)landing/([^/]+)/", 1)


WHITE_SPACE = " \t\n\x0b\f\r"


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def _json_text(value: Column) -> Column:
    """The line from its first visible character; JSON itself allows fewer kinds of white space."""
    return F.ltrim(value, F.lit(WHITE_SPACE))


_LEAF_TARGETS = {IntegerType: "int", LongType: "bigint", DoubleType: "double"}


def _leaf_ok(base: Column, path: str, dtype: DataType) -> Column:
    """The scalar at ``path`` is present and of the right JSON type."""
    kind = F.schema_of_variant(F.variant_get(base, path, "variant"))  # NULL when absent, VOID for null
    if isinstance(dtype, StringType):
        return kind.isin("STRING", "VOID")
    target = _LEAF_TARGETS[type(dtype)]
    typed = F.try_variant_get(base, path, target).isNotNull()
    if isinstance(dtype, DoubleType):
        return (kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")) & typed
    return kind.isin(*_INTEGER_KINDS) & typed


def _conforms(base: Column, dtype: DataType, path: str = "$",
              optional_arrays: tuple[str, ...] = ()) -> Column:
    """True when the value at ``path`` of the variant ``base`` fits ``dtype``.

    Every scalar leaf is reached by one full path from ``base``, so no
    intermediate objects are copied.  An object is recognised by its fields:
    a missing or non-object value has none, so its first leaf check fails.
    Only array elements become variants of their own.
    """
    if isinstance(dtype, StructType):
        out = None
        for field in dtype.fields:
            child_path = f"{path}.{field.name}"
            if field.name in optional_arrays:
                present = F.variant_get(base, child_path, "variant")
                ok = present.isNull() | F.is_variant_null(present) | _conforms(base, field.dataType, child_path)
            else:
                ok = _conforms(base, field.dataType, child_path)
            out = ok if out is None else out & ok
        return F.coalesce(out, F.lit(False))
    if isinstance(dtype, ArrayType):
        elements = F.try_variant_get(base, path, "array<variant>")
        return F.coalesce(elements.isNotNull() & F.forall(
            elements, lambda e: e.isNotNull() & _conforms(e, dtype.elementType)), F.lit(False))
    return F.coalesce(_leaf_ok(base, path, dtype), F.lit(False))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
"""Only standard JSON: double-quoted strings, and no NaN or Infinity."""


def _typed(value: Column, schema: StructType) -> Column:
    """The typed record of a line already known to be valid.

    Spark's typed JSON reader gives the same values as the variant for such a
    line (it, too, reads the first object and ignores what follows) and
    builds the nested struct directly.
    """
    return F.from_json(_json_text(value), schema, STRICT_JSON)


def record_columns(kind: str, record: str = "record") -> list[Column]:
    """The record's fields as columns; a missing optional item list becomes empty."""
    schema = KIND_SCHEMAS[kind]
    optional = OPTIONAL_EMPTY_ARRAYS.get(kind, ())
    cols = []
    for field in schema.fields:
        c = F.col(f"{record}.{field.name}")
        if field.name in optional:
            c = F.coalesce(c, F.array().cast(field.dataType))
        cols.append(c.alias(field.name))
    return cols


def classify(rows: DataFrame, schema: StructType, optional_arrays: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` plus what their text column ``value`` holds: ``blank``, ``valid`` and the typed ``record``.

    The text is parsed once into a column that every check shares, and once
    more into the record, which is null unless valid.  ``valid`` is exploded
    from an array of one value: a filter on it then reads the outcome, where
    it would otherwise parse the text anew for every field it checks.
    """
    parsed = rows.withColumn("_v", F.from_json(_json_text(F.col("value")), VariantType(), STRICT_JSON))
    blank = is_blank(F.col("value"))
    valid = ~blank & F.col("_v").isNotNull() & _conforms(F.col("_v"), schema, "$", optional_arrays)
    return (parsed.withColumn("blank", blank)
            .withColumn("valid", F.explode(F.array(F.coalesce(valid, F.lit(False)))))
            .withColumn("record", F.when(F.col("valid"), _typed(F.col("value"), schema)))
            .drop("_v"))


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Classify feed rows of one kind.

    Returns the input columns plus ``blank`` (bool), ``valid`` (bool),
    ``record`` (the typed struct, null unless valid) and ``kind``.  Rows of
    other kinds are filtered out first, on the scan.
    """
    rows = lines.where(F.col("source_file").startswith(landing_prefix(kind)))
    return classify(rows, KIND_SCHEMAS[kind], OPTIONAL_EMPTY_ARRAYS.get(kind, ())).withColumn("kind", F.lit(kind))


def validity_by_kind(lines: DataFrame) -> DataFrame:
    """Every feed row plus ``kind``, ``blank`` and ``valid`` under its own kind's rules.

    The line is parsed once and checked against the schema its folder names;
    lines of an unknown kind are never valid.
    """
    kind = feed_kind(F.col("source_file"))
    parsed = lines.withColumn("kind", kind).withColumn("_v", F.from_json(_json_text(F.col("value")), VariantType(), STRICT_JSON))
    blank = is_blank(F.col("value"))
    checks = None
    for name, schema in KIND_SCHEMAS.items():
        ok = _conforms(F.col("_v"), schema, "$", OPTIONAL_EMPTY_ARRAYS.get(name, ()))
        checks = (F.when(F.col("kind") == name, ok) if checks is None
                  else checks.when(F.col("kind") == name, ok))
    valid = F.coalesce(~blank & F.col("_v").isNotNull() & checks.otherwise(F.lit(False)), F.lit(False))
    return parsed.withColumn("blank", blank).withColumn("valid", valid).drop("_v")


def valid_records(parsed: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the valid lines: the record's columns plus source_file and line_no."""
    return parsed.where("valid").select(*record_columns(kind), "source_file", "line_no")


def valid_records_with_arrival(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where("valid").select(*record_columns(kind), "source_file", "line_no", "arrived_at")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that failed: source_file, line_no and the raw value."""
    return parsed.where(~F.col("blank") & ~F.col("valid")).select("source_file", "line_no", "value")


def ingest_lines(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine) for one record kind."""
    parsed = parse_lines(lines, kind)
    return valid_records(parsed, kind), quarantined_lines(parsed)
