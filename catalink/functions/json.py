"""JSON column helpers: object checks, key presence, id extraction, type drift.

All of these compile to Catalyst expressions (no Python UDFs), so they run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.schema import PAYLOAD_SCHEMA

#: Key of an object set behind a text to see whether the text ends where its own object does.
_LAST = "behind the text"


def is_json_object(text: Column) -> Column:
    """True when the whole of ``text`` is one JSON object, False otherwise (never NULL).

    A parser stops after the first object, so text behind it goes unseen. As the first of two
    elements of an array, the object must end where the text does, or the second is not reached.
    """
    return F.coalesce(_of_object(text, lambda _: F.lit(True)), F.lit(False))


def _of_object(text: Column, value: Callable[[Column], Column], **options: str) -> Column:
    """``value`` of the map that ``text`` is as one whole JSON object, NULL for other texts.

    As the argument of a function the parsed text is read once, not once for each use.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_LAST}":0}}]')), "array<map<string,string>>", {"allowSingleQuotes": "false"} | options)

    def of_both(b: Column) -> Column:
        whole = (F.size(b) == 2) & F.get(b, F.lit(0)).isNotNull() & F.map_contains_key(F.get(b, F.lit(1)), _LAST)
        return F.when(whole, value(F.get(b, F.lit(0))))

    return F.get(F.transform(F.array(both), of_both), F.lit(0))


def payload(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """A JSON object read by its declared schema; a mistyped value is NULL for that field only.

    The parser itself would turn booleans, lists and objects into text where text is declared.
    Such a value is first moved to a key of its own and its field set to null. Looking for the
    colons before such values is cheap, as most are few; only then is the key looked at.
    """
    keys = "|".join(sorted(_text_keys(schema)))
    mistyped = rf':(?=\s*(?:true|false|[\[{{]))(?<="(?:{keys})"\s{{0,9}}:)'
    exact = F.regexp_replace(text, mistyped, r':null,"mistyped":') if keys else text
    return F.from_json(exact, schema, {"allowSingleQuotes": "false"})


def _text_keys(dtype: T.DataType) -> set[str]:
    """Names of the text fields at any depth."""
    if isinstance(dtype, T.ArrayType):
        return _text_keys(dtype.elementType)
    if not isinstance(dtype, T.StructType):
        return set()
    return {f.name for f in dtype.fields if isinstance(f.dataType, T.StringType)}.union(*(_text_keys(f.dataType) for f in dtype.fields))


def missing_keys(text: Column, keys: Sequence[str]) -> Column:
    """Required ``keys`` absent from the top level of a JSON object, in byte order.

    Presence only: a key holding JSON null counts as present. NULL when the
    text is NULL or not a JSON object (truncated text, arrays, HTML...).
    """
    wanted = F.array(*[F.lit(k) for k in sorted(keys, key=lambda k: k.encode())])
    return _of_object(text, lambda found: F.array_except(wanted, F.map_keys(found)), allowNonNumericNumbers="false")


def body_id(text: Column, key: str = "id") -> Column:
    """The integer id at ``key``: a JSON integer or a string of ASCII digits.

    NULL for anything else (fractions, booleans, NULL, signed strings, ids
    that overflow a long).
    """
    typed = F.from_json(text, T.StructType([T.StructField(key, T.LongType())]))[key]
    raw = F.from_json(text, T.StructType([T.StructField(key, T.StringType())]))[key]

    def of_raw(r: Column) -> Column:
        # Digits settle it; only for the few other ids does it matter whether they are numbers.
        return F.when(r.rlike(r"^[0-9]+\z"), r.try_cast("long")).otherwise(typed)

    return F.get(F.transform(F.array(raw), of_raw), F.lit(0))


def _string_leaves(dtype: T.DataType) -> T.DataType:
    """``dtype`` with every leaf read as text: the loosest parse of the same nesting."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _string_leaves(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_string_leaves(dtype.elementType))
    return T.StringType()


def _lost(loose: Column, typed: Column, dtype: T.DataType) -> Column:
    """True when a value present in ``loose`` (string leaves) is NULL in ``typed``."""
    lost = loose.isNotNull() & typed.isNull()
    if isinstance(dtype, T.StructType):
        inner = _any([_lost(loose[f.name], typed[f.name], f.dataType) for f in dtype.fields])
        return lost | (typed.isNotNull() & inner)
    if isinstance(dtype, T.ArrayType):
        pairs = F.arrays_zip(loose.alias("l"), typed.alias("t"))
        inner = F.exists(pairs, lambda p: _lost(p["l"], p["t"], dtype.elementType))
        return lost | (typed.isNotNull() & F.coalesce(inner, F.lit(False)))
    return lost


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def schema_drift(text: Column, typed: Column, schema: T.StructType) -> Column:
    """True when ``text`` is not a JSON object, or when any key present with a
    non-null value, at any depth of ``schema``, parses to NULL in ``typed``.

    ``typed`` must be ``payload(text, schema)``. Two more parses of the
    whole document do the work: each top-level value as raw text (a list
    given as a string shows here), and the same nesting with text leaves,
    compared leaf by leaf and element by element with ``typed`` (a quoted
    nested id shows there). A container nested below the top level that has
    the wrong JSON type in its own right is read as NULL by both and is not
    reported.
    """
    top = F.from_json(text, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    loose = F.from_json(text, _string_leaves(schema))

    def lost(read: Column) -> Column:
        checks = []
        for f in schema.fields:
            checks.append(read["top"][f.name].isNotNull() & read["typed"][f.name].isNull())
            if isinstance(f.dataType, (T.StructType, T.ArrayType)):
                checks.append(_lost(read["loose"][f.name], read["typed"][f.name], f.dataType))
        return _any(checks)

    # As the argument of a function the text is parsed once each way, not once for each check.
    parses = F.array(F.struct(top.alias("top"), loose.alias("loose"), typed.alias("typed")))
    return ~is_json_object(text) | F.get(F.transform(parses, lost), F.lit(0))
