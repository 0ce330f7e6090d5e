"""Reading loosely typed JSON held in a VARIANT column.

Raw case reports are schemaless: any field may be missing, explicitly null, or
of an unexpected JSON type. A typed ``from_json`` schema cannot tell a missing
key from an explicit null and turns a single object in place of a list into
NULL, so payloads are parsed once into a VARIANT and every field the loader
needs is read by path. The helpers here give the JSON kind of a value and its
text in the forms the stored tables use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A struct type with a field no report carries: casting a variant to it
# succeeds exactly for JSON objects, without walking the object's contents.
_OBJECT_PROBE = "struct<__casewise_probe__:variant>"


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def is_object_at(v: Column, path: str) -> Column:
    """Whether the value at ``path`` is a JSON object, told without copying it."""
    return F.try_variant_get(v, path, _OBJECT_PROBE).isNotNull()


def list_at(v: Column, path: str) -> Column:
    """:func:`as_list` of the value at ``path``."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.when(arr.isNotNull(), arr).when(is_object_at(v, path), F.array(field(v, path)))


def is_json_null(x: Column) -> Column:
    return x.isNotNull() & F.is_variant_null(x)


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", _OBJECT_PROBE).isNotNull()


def as_array(x: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(x, "$", "array<variant>")


def as_list(x: Column) -> Column:
    """A JSON list as ``array<variant>``, a single object as a list of one, else NULL.

    The list cast is tried first: it is the common shape, and a cast that
    does not apply costs far more than one that does.
    """
    arr = as_array(x)
    return F.when(arr.isNotNull(), arr).when(is_object(x), F.array(x))


def scalar_type(x: Column) -> Column:
    """Variant type name: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN``, ``VOID``, ``OBJECT`` / ``ARRAY`` for containers, or ``MISSING``
    when there is no value. Meant for values that are usually scalars: a
    container's contents are walked."""
    t = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit("MISSING"))
        .when(t.startswith("OBJECT"), F.lit("OBJECT"))
        .when(t.startswith("ARRAY"), F.lit("ARRAY"))
        .otherwise(t)
    )


def text_kind(s: Column) -> Column:
    """JSON kind of JSON text from its first significant character; ``invalid``
    when the text does not parse (``parsed`` is NULL)."""
    return _kind_from_char(F.regexp_extract(s, r"^[ \t\r\n]*(.)", 1))


def _kind_from_char(c: Column) -> Column:
    return (
        F.when(c == "{", F.lit("object"))
        .when(c == "[", F.lit("array"))
        .when(c == '"', F.lit("string"))
        .when(c.isin("t", "f"), F.lit("boolean"))
        .when(c == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _is_integer(x: Column, t: Column) -> Column:
    """Whether a JSON number was written without fraction and exponent.

    The variant drops the zeros of ``1.0`` but keeps the number a decimal, while
    an integer is a decimal only where it exceeds a long.
    """
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (
        t.rlike(r"^DECIMAL\(\d+,0\)$") & F.try_variant_get(x, "$", "long").isNull()
    )


def _is_number_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def json_kind(x: Column) -> Column:
    """JSON kind: object, array, string, number, boolean or null."""
    t = scalar_type(x)
    return (
        F.when(t == "OBJECT", F.lit("object"))
        .when(t == "ARRAY", F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(_is_number_type(t), F.lit("number"))
    )


def text(x: Column) -> Column:
    """The value as stored text: strings as they are, other scalars in JSON
    form, objects and lists as JSON text; NULL for missing or null."""
    return F.when(is_json_null(x), F.lit(None)).otherwise(F.try_variant_get(x, "$", "string"))


def text_at(v: Column, path: str) -> Column:
    """:func:`text` of the value at ``path``."""
    return F.try_variant_get(v, path, "string")


def code_text(x: Column, missing: str | None = "", t: Column | None = None) -> Column:
    """The value as Python's ``str()`` would render it, for code lookups.

    Strings as they are, integers as digits, booleans ``True``/``False``,
    JSON null ``None``; a missing value gives ``missing``. Fractional numbers
    always render with a decimal point, so they never equal an integer code.
    ``t`` is the value's :func:`scalar_type` when already known.
    """
    t = scalar_type(x) if t is None else t
    plain = F.try_variant_get(x, "$", "string")
    return (
        F.when(x.isNull(), F.lit(missing))
        .when(t == "VOID", F.lit("None"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), "True").otherwise("False"))
        .when((t == "STRING") | _is_integer(x, t), plain)
        .when(_is_number_type(t) & ~plain.contains(".") & ~F.lower(plain).contains("e"), F.concat(plain, F.lit(".0")))
        .otherwise(plain)
    )


def is_falsy(x: Column, t: Column | None = None) -> Column:
    """Python truthiness of the JSON value: missing, null, false, 0, '' and
    empty lists or objects are falsy. ``t`` as in :func:`code_text`."""
    t = scalar_type(x) if t is None else t
    return (
        F.when(x.isNull() | (t == "VOID"), F.lit(True))
        .when(t == "STRING", F.try_variant_get(x, "$", "string") == "")
        .when(t == "BOOLEAN", ~F.try_variant_get(x, "$", "boolean"))
        .when(_is_number_type(t), F.try_variant_get(x, "$", "double") == 0)
        .when(t == "ARRAY", F.array_size(as_array(x)) == 0)
        .when(t == "OBJECT", F.size(F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))) == 0)
        .otherwise(F.lit(False))
    )


def id_text(x: Column, t: Column | None = None) -> Column:
    """Report id text: a JSON string verbatim, an integer as its digits,
    ``True``/``False`` for booleans; NULL for anything else."""
    t = scalar_type(x) if t is None else t
    return (
        F.when((t == "STRING") | _is_integer(x, t), F.try_variant_get(x, "$", "string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), "True").otherwise("False"))
    )


def number(x: Column, t: Column | None = None) -> Column:
    """The value as a double when it is a JSON number or text reading as a
    decimal floating-point literal (white space, sign, exponent, underscores
    between digits, ``nan`` and ``inf`` allowed); else NULL."""
    t = scalar_type(x) if t is None else t
    return F.when(_is_number_type(t), F.try_variant_get(x, "$", "double")).when(
        t == "STRING", parse_float_text(F.try_variant_get(x, "$", "string"))
    )


def scalars(*values: Column) -> Column:
    """What is needed of several values, usually scalars, each read once from its variant.

    An array with a struct for each value: its type ``t`` as :func:`scalar_type`
    gives it, but NULL for a missing value; ``text`` as :func:`text`; ``code`` as
    :func:`code_text`, NULL for a missing value; and ``falsy`` as :func:`is_falsy`.
    The rules are applied by one small expression for all values: written out for
    each of many fields they grow to code that the JVM doesn't compile.
    """
    read = F.transform(
        F.array(*values),
        lambda x: F.struct(F.schema_of_variant(x).alias("t"), F.try_variant_get(x, "$", "string").alias("text")))
    return F.transform(read, _scalar)


def _scalar(s: Column) -> Column:
    t, plain = s["t"], s["text"]
    whole = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (
        t.rlike(r"^DECIMAL\(\d+,0\)$") & plain.try_cast("long").isNull())
    return F.struct(
        F.when(t == "STRING", t).when(t.startswith("OBJECT"), F.lit("OBJECT")).when(t.startswith("ARRAY"), F.lit("ARRAY"))
        .otherwise(t).alias("t"),
        plain.alias("text"),
        F.when(t == "STRING", plain).when(t == "VOID", F.lit("None")).when(t == "BOOLEAN", F.initcap(plain))
        .when(_is_number_type(t) & ~whole & ~plain.contains(".") & ~F.lower(plain).contains("e"), F.concat(plain, F.lit(".0")))
        .otherwise(plain).alias("code"),
        F.when(t == "STRING", plain == "").when(t.isNull() | (t == "VOID"), F.lit(True))
        .when(t == "BOOLEAN", plain == "false").when(_is_number_type(t), plain.try_cast("double") == 0)
        .otherwise(plain.isin("[]", "{}")).alias("falsy"),
    )


def scalar_id(s: Column) -> Column:
    """:func:`id_text` of a value read by :func:`scalars`."""
    fraction = s["t"].startswith("DECIMAL") & (s["code"].contains(".") | F.lower(s["code"]).contains("e"))
    kept = s["t"].isin("STRING", "BOOLEAN", "TINYINT", "SMALLINT", "INT", "BIGINT") | (s["t"].startswith("DECIMAL") & ~fraction)
    return F.when(kept, s["code"])


def scalar_number(s: Column) -> Column:
    """:func:`number` of a value read by :func:`scalars`."""
    return F.when(s["t"] == "STRING", parse_float_text(s["text"])).when(_is_number_type(s["t"]), s["text"].try_cast("double"))


_DIGITS = r"[0-9](?:_?[0-9])*"
_FLOAT_LITERAL = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)
WHITESPACE_CHARS = r"(?U)[\s\x{1c}-\x{1f}]"


def strip_ws(s: Column) -> Column:
    """Strip leading and trailing Unicode white space, as Python's ``str.strip()``."""
    return F.regexp_replace(s, rf"^{WHITESPACE_CHARS}+|{WHITESPACE_CHARS}+$", "")


def parse_float_text(s: Column) -> Column:
    t = strip_ws(s)
    body = F.regexp_replace(t, "_", "")
    low = F.lower(body)
    special = (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    # the usual form is told by a much cheaper pattern
    return F.when(s.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), s.try_cast("double")).when(
        t.rlike(_FLOAT_LITERAL), F.coalesce(body.try_cast("double"), special))
