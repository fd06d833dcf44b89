"""Typed extraction of JSON feed records.

A record body is parsed once with ``from_json`` into string fields, one per
expected key (keys match case-sensitively, missing keys give NULL, extra keys
are ignored). The body is parsed inside a larger object, followed by an end
mark that is only reached behind exactly one object. That rejects truncated
text, scalars, arrays and trailing content, none of which the plain struct
parse notices. Numeric fields are then cast with
``try_cast`` so a value that does not fit marks the record bad instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_JSON = "not_json"
BAD_VALUE = "bad_value"
LONG_GENDER = "long_gender"


def raw_fields(body: Column, keys: list[str]) -> Column:
    """Parse ``body`` into ``record``, a struct of string fields, and ``end``, the mark behind it."""
    record = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    schema = T.StructType([T.StructField("record", record), T.StructField("end", T.StringType())])
    return F.from_json(F.concat(F.lit('{"record":'), body, F.lit(',"end":"."}')), schema, {"allowSingleQuotes": "false"})


def as_written(body: Column, key: str, raw: Column) -> Column:
    """A string field with the digits of the body, where the parser has rewritten a number.

    That happens to numbers with a fraction or an exponent: ``1541106106796.0``
    is parsed to ``1.541106106796E12``. The number behind ``key`` that has the
    parsed value is then taken from the text.
    """
    numbers = F.regexp_extract_all(body, F.lit(f'"{key}"\\s*:\\s*(-?[0-9][-+.eE0-9]*)'), F.lit(1))
    same = F.filter(numbers, lambda x: x.try_cast("double") == raw.try_cast("double"))
    return F.when(raw.rlike("^-?[0-9]+[.eE]"), F.coalesce(F.try_element_at(same, F.lit(-1)), raw)).otherwise(raw)


def is_one_object(parsed: Column) -> Column:
    """True when the body parsed as exactly one JSON object."""
    return F.coalesce(parsed["record"].isNotNull() & (parsed["end"] == "."), F.lit(False))


def is_blank(body: Column) -> Column:
    """Empty or white-space-only bodies are skipped, neither staged nor bad."""
    return F.trim(body, F.lit(" \t\r\n\f\u000b")) == F.lit("")


def typed_value(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """Cast raw text to ``data_type``; return (value, does-not-fit flag).

    The empty string gives NULL and is not an error. Integers accept integral
    numbers written with a fraction or exponent (``3.0``, ``1e3``); decimals
    round half away from zero.
    """
    empty = raw.isNull() | (raw == F.lit(""))
    if isinstance(data_type, T.StringType):
        return raw, F.lit(False)
    if isinstance(data_type, T.IntegerType):
        direct = raw.try_cast("int")
        wide = raw.try_cast("decimal(38,9)")
        integral = F.when(wide == F.floor(wide), wide.try_cast("int"))
        value = F.coalesce(direct, integral)
    elif isinstance(data_type, T.DecimalType):
        value = raw.try_cast(data_type.simpleString())
    elif isinstance(data_type, T.LongType):
        value = raw.try_cast("bigint")
    else:
        raise TypeError(f"unsupported staging type {data_type}")
    value = F.when(empty, F.lit(None).cast(data_type)).otherwise(value)
    return value, (~empty) & value.isNull()
