"""JSON column helpers.

Feed records are read as variants, which keep each value's JSON type, so validation can
tell a number from numeric text and an explicit null from an absent key. Stored payloads,
which are already validated, are read with ``from_json`` and a narrow schema so that the
parser skips the long description fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.functions.numbers import SALARY_DECIMAL, text_to_double

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_variant(text: Column | str) -> Column:
    """JSON text to a variant; NULL when the text is not JSON."""
    return F.try_parse_json(text)


#: Accept what ``parse_variant`` accepts.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole(text: Column, kind: str, last: str) -> Column:
    """The value of a JSON text of any length (a variant holds at most 128 MiB), NULL if it is not of this kind.

    Spark's parsers stop after the first value and ignore what follows. So the text is read as the
    first of two elements: anything behind it breaks the array, or gives it another length.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f",{last}]")), f"array<{kind}>", _STRICT)
    return F.try_element_at(F.filter(F.array(both), lambda pair: F.size(pair) == 2), F.lit(1))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else."""
    return _whole(text, "string", "0").isNotNull()


def parse_array(text: Column) -> Column:
    """The elements of a JSON array, each as a variant; NULL for any other text."""
    return _whole(text, "array<variant>", "[]")[0]


def as_sent(values: Column, texts: Column) -> Column:
    """Each element of an array as its own JSON text, with numbers spelled as sent.

    ``texts`` are the same elements parsed as text, where strings have lost their quotes.
    """
    return F.zip_with(values, texts, lambda value, text: F.when(F.schema_of_variant(value).isin("STRING", "VOID"), F.to_json(value)).otherwise(text))


def parse_texts(text: Column) -> Column:
    """The elements of a JSON array as text (see ``as_sent``); NULL for any other text."""
    return _whole(text, "array<string>", "[]")[0]


def parse_object(text: Column, fields: str) -> Column:
    """Some fields (``name:type``) of a JSON object; NULL for any other text."""
    return _whole(text, f"struct<{fields}>", "{}")[0]


def field(value: Column, key: str) -> Column:
    """The variant under ``key`` of an object: SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def first_present(value: Column, *keys: str) -> Column:
    """The first of ``keys`` present in the object, even when its value is JSON null."""
    return F.coalesce(*[field(value, k) for k in keys])


def json_kind(value: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null; NULL if absent."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.rlike(_NUMERIC_VARIANT), F.lit("number"))
            .otherwise(F.lit("other")))


def variant_elements(value: Column) -> Column:
    """Elements of a JSON array as variants, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def payload_struct(payload: Column | str, text_fields: list[str], array_fields: list[str],
                   salary_fields: tuple[str, ...] = ()) -> Column:
    """Parse a stored payload once into text, text-array and salary fields.

    A text field holds the value's text (a number as parsed), NULL when the key is
    absent or JSON null. An array field holds the elements as text when the value is an array
    and NULL otherwise, so a string that merely looks like an array is never split. A salary
    field is an exact decimal, NULL when the value is no number.
    """
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in text_fields]
        + [T.StructField(f, T.ArrayType(T.StringType())) for f in array_fields]
        + [T.StructField(f, SALARY_DECIMAL) for f in salary_fields])
    return F.from_json(payload, schema)


def text_array_or_empty(values: Column) -> Column:
    """An array of text, or the empty array when the value was not an array."""
    return F.coalesce(values, F.array().cast(T.ArrayType(T.StringType())))


def to_payload(record: Column) -> Column:
    """Serialize a struct as a JSON object, keeping null fields as JSON null."""
    return F.to_json(record, {"ignoreNullFields": "false",
                              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})


_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)>$"


def with_field_kinds(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add, per named field variant, its value ``_v_<name>``, schema ``_s_<name>`` and kind ``_k_<name>``.

    Each is computed once in its own projection: a schema or kind is then read as a column by
    every check that needs it instead of being recomputed inside each branch of a test.
    """
    values = df.select("*", *[c.alias(f"_v_{n}") for n, c in fields.items()])
    schemas = values.select(
        "*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_s_{n}") for n in fields],
        *[F.is_variant_null(F.col(f"_v_{n}")).alias(f"_z_{n}") for n in fields])
    return schemas.select("*", *[_kind_from(n).alias(f"_k_{n}") for n in fields])


def _kind_from(name: str) -> Column:
    v, s, z = F.col(f"_v_{name}"), F.col(f"_s_{name}"), F.col(f"_z_{name}")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(z, F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.rlike(_NUMERIC_VARIANT), F.lit("number"))
            .otherwise(F.lit("other")))


def kind(name: str) -> Column:
    """Kind of a field added by ``with_field_kinds``."""
    return F.col(f"_k_{name}")


def value(name: str) -> Column:
    """Variant of a field added by ``with_field_kinds``."""
    return F.col(f"_v_{name}")


def _no_null_elements(name: str) -> Column:
    return F.forall(variant_elements(value(name)), lambda e: ~F.is_variant_null(e))


def text_list_ok(name: str) -> Column:
    """The field is an array whose elements are all strings (an empty array included)."""
    s = F.col(f"_s_{name}")
    return F.coalesce((s == "ARRAY<STRING>") | (s == "ARRAY<VOID>"), F.lit(False)) & \
        F.coalesce(_no_null_elements(name), F.lit(False))


def number_list_ok(name: str) -> Column:
    """The field is an array whose elements are all numbers (an empty array included)."""
    s = F.col(f"_s_{name}")
    return F.coalesce(s.rlike(_NUMERIC_ARRAY) | (s == "ARRAY<VOID>"), F.lit(False)) & \
        F.coalesce(_no_null_elements(name), F.lit(False))


def text_of(name: str) -> Column:
    """The string of a field that is a JSON string, else NULL."""
    return F.when(kind(name) == "string", F.try_variant_get(value(name), "$", "string"))


def number_of(name: str) -> Column:
    """A double from a JSON number or numeric text, else NULL."""
    return (F.when(kind(name) == "number", F.try_variant_get(value(name), "$", "double"))
            .when(kind(name) == "string", text_to_double(F.try_variant_get(value(name), "$", "string"))))


def kind_columns(df: DataFrame) -> list[str]:
    """The helper columns ``with_field_kinds`` added, to drop afterwards."""
    return [c for c in df.columns if c[:3] in ("_v_", "_s_", "_z_", "_k_")]


def json_text(payload: Column | str, key: str) -> Column:
    """A payload field as text (a number as parsed, e.g. 1.50 as 1.5); NULL when absent or JSON null."""
    return payload_struct(payload, [key], [])[key]


def json_string_array(payload: Column | str, key: str) -> Column:
    """A payload array's elements as text; [] when the value is absent or not an array."""
    return text_array_or_empty(payload_struct(payload, [], [key])[key])


def list_or_empty(values: Column, element_type: T.DataType) -> Column:
    """An absent list as []; elements cast to ``element_type`` (integer offsets widen to double)."""
    array_type = T.ArrayType(element_type)
    return F.coalesce(values.cast(array_type), F.array().cast(array_type))
