"""Strict JSON parsing that accepts only complete documents and values of the expected JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: str, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``. Return null for any other input.

    ``from_json`` stops after the first value and would accept ``{...} junk``. To detect trailing content,
    the text is wrapped in an array with a sentinel, which must be parsed directly after the object.

    The result is a single-row generator expression. This blocks pushdown of downstream filters, each of
    which would otherwise parse the text again.
    """
    sentinel = f"xxhash64({text})"
    wrapped_json = F.expr(f"""concat('[', {text}, ',{{"_seal":', {sentinel}, '}}]')""")
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_object(values: Column) -> Column:
        is_valid = (F.size(values) == 2) & (
            F.get(values, 1)["_seal"] == F.expr(f"string({sentinel})")
        )
        return F.when(is_valid, F.get(values, 0))

    return F.explode(F.transform(F.array(parsed), unwrap_object))


def variant_string(value: str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.expr(
        f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"
    )


def variant_integer(value: str) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.expr(
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def json_string_at(text: str, path: str) -> Column:
    """Extract the decoded string at a ``path`` like ``$.a.b``, or null if it is missing or not a string.

    If an object has duplicate keys, the last value is used.
    """
    keys, schema = path.split(".")[1:], "variant"
    for key in reversed(keys):
        schema = f"struct<{key}: {schema}>"
    return variant_string(f"{strict_from_json_sql(text, schema)}.{'.'.join(keys)}")


def strict_from_json_sql(text: str, schema: str) -> str:
    """Build SQL for ``from_json`` with strict parser options. Unlike ``parse_json``, it accepts duplicate keys."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({text}, '{schema}', map({options}))"
