"""Strict checks of delivered JSON lines against the account record schema.

Spark's JSON reader is lenient: it ignores text after the first object and stores numbers
or objects found in a string field as their JSON text.  Delivered lines must instead be
exactly one standard JSON object whose known fields have their declared types; unknown
fields are ignored, and NaN is accepted as a missing number.

The checks are column expressions.  A line is read with a copy of the schema whose plain
fields are variants, which tell how each value was written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.schema import RECORD_BODY_TYPE

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The name that the reader gives to lines in which an object or array is something else.
MISFIT = "_misfit"
#: How a variant's type begins for each declared type.
WRITTEN_AS = {T.StringType(): ("a string", "STRING"), T.BooleanType(): ("a boolean", "BOOLEAN"), T.DoubleType(): ("a number", "BIGINT|DECIMAL|DOUBLE")}


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _as_written(kind: T.DataType) -> T.DataType:
    """The type with variants in place of its plain fields."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(field.name, _as_written(field.dataType)) for field in kind.fields])
    return T.ArrayType(_as_written(kind.elementType)) if isinstance(kind, T.ArrayType) else T.VariantType()


def _misfits(value: Column, kind: T.DataType, path: str, listed: bool = False) -> Iterator[tuple[Column, str]]:
    """For each plain field whether it holds a value of another type, and what is wrong then.

    ``listed`` tells that the value comes from the items of an array and is an array itself.
    """
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from _misfits(value[field.name], field.dataType, f"{path}.{field.name}", listed)
    elif isinstance(kind, T.ArrayType):
        yield from _misfits(value, kind.elementType, path, True)
    else:
        name, types = WRITTEN_AS[kind]

        def differs(item: Column) -> Column:
            return F.coalesce(~F.schema_of_variant(item).rlike(f"^({types}|VOID)"), F.lit(False))

        yield F.exists(value, differs) if listed else differs(value), f"{path} is not {name}"


def is_one_value(text: Column) -> Column:
    """Whether a text is one standard JSON value and nothing else; null if it is not JSON at all."""
    # Put in a list before its own checksum, which it can't hold, it must be the only other item.
    checksum = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")), "array<string>", STANDARD_JSON)
    return with_value(items, lambda found: (F.size(found) == 2) & (found[1] == checksum))


def line_problem(text: Column, schema: T.StructType = RECORD_BODY_TYPE, required: str = "customer") -> Column:
    """The first problem of a trimmed line, null for a valid one."""
    # For the checks a NaN is like any other number.  In a string the change does no harm.
    text = F.regexp_replace(text, r"(?<=[:\[,\s])NaN(?=[\s,}\]])", "0")
    kind = _as_written(schema).add(MISFIT, T.StringType())
    options = {**STANDARD_JSON, "columnNameOfCorruptRecord": MISFIT}

    def problem(record: Column) -> Column:
        found = F.when(record[required].isNull(), F.lit(f"no {required} object"))
        for wrong, what in _misfits(record, schema, "$"):
            found = found.when(wrong, F.lit(f"wrong type: {what}"))
        return found.when(record[MISFIT].isNotNull(), F.lit("wrong type: an object or array is expected"))

    return (
        F.when(text.isNull(), F.lit("missing line"))
        .when(~F.coalesce(is_one_value(text), F.lit(False)), F.lit("invalid JSON"))
        .when(~text.startswith("{"), F.lit("not a JSON object"))
        .otherwise(with_value(F.from_json(text, kind, options), problem))
    )
