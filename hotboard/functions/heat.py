"""Typed fields of one heat line.

A line is accepted when it is exactly one JSON object (blanks around it
allowed) whose ``cate`` is a non-empty string or a number and whose ``hot`` is
a number, or a string that is one once its thousands commas are removed.
``hot`` truncates toward zero; ``name`` is the text of the field, or null.

Nearly all lines take the quick way through Spark's JSON-to-variant parser.  It
ignores what follows the first complete value, so the line is parsed as the
first element of an array that ends with the line's hash: anything after the
object then breaks the array or displaces the hash.  But it forgets how a number
was written (12.50) and refuses keys that occur twice.  Lines with such fields
are rewritten by regular expressions first: every string gets an ``s`` in front
and every number becomes a string with an ``n`` in front.  Spark's parser for
structs then gives each field's kind and exact text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-])"
_LAST = "last"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sign, digits before and after the point, and exponent of a number written as text.
_NUMBER_TEXT = r"^[\x00-\x20]*([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[\x00-\x20]*$"
_DIGITS = 40  # more than any bigint has


def materialized(**columns: Column) -> Column:
    """Generator column yielding one row with ``columns``.

    Spark works a generator's values out once, while it would copy a plain column
    into every expression that reads it later.
    """
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def quick_line(value: Column) -> Column:
    """The line as a variant array with its hash behind it."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("\n,"), F.xxhash64(value).cast("string"), F.lit("]")))


def is_single(value: Column, quick: Column) -> Column:
    """Whether nothing follows the object in a line that :func:`quick_line` parsed."""
    return F.try_variant_get(quick, "$[1]", "bigint") == F.xxhash64(value)


def quick_kind(quick: Column, field: str) -> Column:
    """``STRING``, ``BIGINT`` or another kind of value; ``VOID`` for a missing or null field."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(quick, f"$[0].{field}", "variant")), F.lit("VOID"))


def quick_text(quick: Column, field: str, kind: Column) -> Column:
    """The field where it is a string."""
    return F.when(kind == "STRING", F.try_variant_get(quick, f"$[0].{field}", "string"))


def quick_integer(quick: Column, field: str, kind: Column) -> Column:
    """The field where it is written as an integer."""
    return F.when(kind == "BIGINT", F.try_variant_get(quick, f"$[0].{field}", "bigint"))


def rewritten_line(value: Column, fields: tuple[str, ...]) -> Column:
    """The line with its strings and numbers marked, parsed as an array of structs."""
    marked = F.regexp_replace(value, f'"({_STRING[1:-1]})"', '"s$1"')
    marked = F.regexp_replace(marked, rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})', '$1"n$2"')
    # the last element of the array has a key that no marked line can hold
    schema = ", ".join(f"{key}: string" for key in (*(f"s{field}" for field in fields), _LAST))
    return F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{_LAST}":""}}]')), f"array<struct<{schema}>>", _STRICT)


def rewritten_fields(parsed: Column, integers: tuple[str, ...]) -> Column:
    """``cate``, ``name``, ``hot`` and ``integers`` from a column made by :func:`rewritten_line`;
    null if the line is no single object."""
    line = F.get(parsed, F.lit(0))

    def text(field: str, kinds: str = "sn") -> Column:
        return F.when(F.substring(line[f"s{field}"], 1, 1).isin(*kinds), F.substr(line[f"s{field}"], F.lit(2)))
    hot = F.coalesce(text("hot", "n"), without_commas(text("hot", "s")))
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_LAST].isNotNull(), F.struct(
        text("cate").alias("cate"), text("name").alias("name"), _truncated(hot).alias("hot"),
        *[text(key, "n").try_cast("bigint").alias(key) for key in integers]))


def without_commas(text: Column) -> Column:
    """Number text without its thousands commas."""
    return F.replace(text, F.lit(","), F.lit(""))


def _truncated(text: Column) -> Column:
    """Number text to bigint, truncated toward zero; null when it is no number.

    The digits are cut as text, since casts round.
    """
    sign, whole, rest, exponent = (F.regexp_extract(text, _NUMBER_TEXT, k) for k in range(1, 5))
    whole = F.regexp_replace(whole, "^0+", "")
    point = F.length(whole) + F.coalesce(exponent.try_cast("bigint"), F.lit(0))
    digits = F.concat(whole, rest)
    shown = F.substring(F.rpad(digits, _DIGITS, "0"), F.lit(1), F.least(point, F.lit(_DIGITS)).cast("int"))
    zero = (point <= 0) | (F.replace(digits, F.lit("0"), F.lit("")) == "")
    return F.when(text.rlike(_NUMBER_TEXT), F.when(zero, F.lit(0)).when(
        point < _DIGITS, F.concat(sign, shown).try_cast("bigint")))
