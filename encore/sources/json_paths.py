"""Records of nested JSON as typed columns, picked by a list of paths.

Each body is parsed once into a variant, from which every path takes its value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import parse
from encore.sources.feeds import BLANK, OK, STATUS, spread


def with_scale(schema: T.StructType, numeric_scale: int) -> T.StructType:
    """The schema with `numeric_scale` decimals in its decimal columns, at the same precision."""
    scaled = lambda t: T.DecimalType(t.precision, numeric_scale) if isinstance(t, T.DecimalType) else t
    return T.StructType([T.StructField(f.name, scaled(f.dataType)) for f in schema.fields])


def parse_json_paths(records: DataFrame, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Parse the `body` of each record; the i-th path, such as ``$.artist.place[0]``, fills the i-th column.

    Keys match case-sensitively. A path that leads nowhere or to a JSON null
    gives NULL, and an object or array is taken as its JSON text. Numbers may
    also be written as text, of which an empty one gives NULL; decimals round
    half away from zero. Returns the other columns of the records, `body`,
    `_status` (``ok``, ``blank``, ``not_json`` or ``bad_value``) and the typed
    columns.
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} paths for {len(schema.fields)} columns")
    records = spread(records, [c for c in ("file_name", "line_no") if c in records.columns])
    # A generator keeps the optimizer from parsing once for every use of the value.
    values = records.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("_value"))
    raw = [F.try_variant_get("_value", path, "string") for path in paths]
    texts = values.select(*records.columns, "_value", F.explode(F.array(F.struct(*[r.alias(f"c{i}") for i, r in enumerate(raw)]))).alias("_raw"))
    typed, misfit = [], F.lit(False)
    for i, field in enumerate(schema.fields):
        value, bad = parse.typed_value(F.col(f"_raw.c{i}"), field.dataType)
        typed.append(value.alias(field.name))
        misfit = misfit | bad
    is_object = F.col("_value").isNotNull() & F.ltrim("body", F.lit(" \t\r\n")).startswith("{")
    status = (
        F.when(F.col("body").isNull() | parse.is_blank(F.col("body")), BLANK)
        .when(~is_object, parse.NOT_JSON)
        .when(misfit, parse.BAD_VALUE)
        .otherwise(OK)
    )
    others = [c for c in records.columns if c != "body" and c not in schema.fieldNames()]
    return texts.select(*others, "body", status.alias(STATUS), *typed)
