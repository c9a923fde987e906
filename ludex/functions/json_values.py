"""Strict JSON object parsing that preserves the JSON type of each value.

Spark's parser coerces any value to a string, making ``"0"`` and ``0`` indistinguishable, and ignores
content after the first value. Tagging every string with a prefix before parsing preserves the types,
and wrapping the input in an envelope makes trailing content a parse error. The envelope ends in an
untagged sentinel key, which tagged input cannot forge.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from ludex.functions.expressions import let_bind, first_matching_label
from ludex.schemas import TEXT, struct

STRING_PREFIX = "s"
# Reader options. By default the parser rejects valid JSON with very long strings or numbers or deep nesting.
NO_SIZE_LIMITS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_tagged_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` if it is exactly one valid JSON object; otherwise return null.

    Keys and string values start with ``STRING_PREFIX``; other values are returned as JSON text.
    """
    tagged = F.regexp_replace(text, _STRING_PATTERN, f'"{STRING_PREFIX}$1')
    element_type = (
        StructType([*schema.fields, StructField("end", TEXT)])
        if isinstance(schema, StructType)
        else schema
    )
    wrapped = F.concat(F.lit('{"values":['), tagged, F.lit(',{"end":""}]}'))
    parsed = F.from_json(
        wrapped,
        struct(values=ArrayType(element_type), broken=TEXT),
        _STRICT_JSON_OPTIONS | NO_SIZE_LIMITS,
    )

    def unwrap(envelope: Column) -> Column:
        is_valid = (
            envelope["broken"].isNull()
            & F.get(envelope["values"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(envelope["values"], 0))

    return let_bind(parsed, unwrap)


def json_type(value: Column) -> Column:
    """Return a tagged value's type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    matched_type = first_matching_label(
        {
            "null": value.isNull(),
            "string": value.startswith(STRING_PREFIX),
            "object": value.startswith("{"),
            "array": value.startswith("["),
            "boolean": value.isin("true", "false"),
        }
    )
    return F.coalesce(matched_type, F.lit("number"))


def as_text(value: Column) -> Column:
    """Strip the prefix from a tagged key or string."""
    return F.substr(value, F.lit(len(STRING_PREFIX) + 1))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Numbers that overflow a double arrive as a quoted infinity."""
    return F.btrim(value, F.lit('"')).try_cast("double")
