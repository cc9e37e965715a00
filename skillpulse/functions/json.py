"""Access to fields of a parsed JSON element held as a Spark VARIANT.

A feed element must tell an absent key from a key holding JSON null, which a struct
schema cannot do. On a VARIANT, ``variant_get(v, '$.k')`` is SQL NULL when the key is
absent and a variant null when the key holds JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds reported by schema_of_variant for JSON integers.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


#: Stands behind a text inside an array, to show that the parser read all of the text.
_END = "end of the text"


def with_parsed(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add the JSON text of a column as a VARIANT; NULL when it is not valid JSON as a whole.

    Each text is parsed once. Where an object repeats a key the last value counts, which is a
    setting of the session that this function makes for itself.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, whole = F.col(text), F.col("_whole")
    is_whole = F.try_variant_get(whole, "$[1]", "string") == _END
    return (
        rows.withColumn("_whole", F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))))
        .withColumn(out, F.when(body.contains(_END), parse_json(body)).when(is_whole, F.try_variant_get(whole, "$[0]", "variant")))
        .drop("_whole")
    )


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON.

    The parser stops after the first value. Text behind it shows when the whole is put inside
    an array and inside an object: no text leaves both of them valid.
    """
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(text))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT: NULL if absent, variant null if JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_present(value: Column) -> Column:
    """True when the key exists, whatever its value."""
    return value.isNotNull()


def is_json_null(value: Column) -> Column:
    """True when the key exists and holds JSON null; false when absent."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def kind(value: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_string(value: Column) -> Column:
    return kind(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("FLOAT", "DOUBLE")


def as_string(value: Column) -> Column:
    """Text of a scalar VARIANT: strings as is, numbers as their digits."""
    return F.try_variant_get(value, "$", "string")


def as_variant_array(value: Column) -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL when the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")
