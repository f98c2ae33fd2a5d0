"""Parse raw terminal messages into typed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, isnotnull, transform, when

from tillwatch import schemas
from tillwatch.functions.numbers import parse_as
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators.shaping import with_expensive_column

_PAYLOAD_FIELDS = schemas.parse_fields(schemas.PAYLOAD)

# Terminals send both quoted and unquoted numbers, so every field is read as a string and cast afterwards.
_RAW_PAYLOAD_SCHEMA = f"STRUCT<{', '.join(f'{name}: STRING' for name in _PAYLOAD_FIELDS)}, broken: STRING>"
_ENVELOPE_SCHEMA = f"STRUCT<items: ARRAY<{_RAW_PAYLOAD_SCHEMA}>, broken: STRING>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Three regex rewrites work around JSON parser limitations that no option fixes, without changing whether a payload
# is valid. Each pattern resumes at the end of the last match and skips whole strings, so it never matches inside one.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LONG_KEY_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\[u]\p{XDigit}{4}){1000,}+"(?=\s*+:)'
)
# The parser normalizes unquoted numbers, e.g. 1.50 becomes 1.5.
_QUOTE_NUMBERS = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})',
    '$1"$2"',
)
# The parser fails on a field with a very deeply nested value. Moved under an empty key, the value is only validated.
_DETACH_NESTED = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[\[{{]))*+:)', '$1null,"":'
# The parser fails on very long keys.
_SHORTEN_KEYS = (
    rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN})*+){_LONG_KEY_PATTERN}',
    '$1""',
)
_MAX_SAFE_PAYLOAD_BYTES = 1000


def parse_transactions(messages: DataFrame) -> DataFrame:
    """Replace `payload` with `well_formed`, the six typed fields and `txn_ts`, in a batch or streaming DataFrame.

    No rows are dropped. A payload that is not exactly one valid JSON object yields a row with every field null,
    and an invalid field never affects the other fields.
    """
    fields = {
        name: parse_as(f"_texts.{name}", sql_type)
        for name, sql_type in _PAYLOAD_FIELDS.items()
    }
    typed = _with_raw_fields(messages).withColumns(
        {"well_formed": isnotnull("_texts"), **fields}
    )
    return with_expensive_column(
        typed.drop("payload", "_texts"), "txn_ts", parse_timestamp("transaction_dt")
    )


def _with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add `_texts`, a struct of the payload's fields as strings, or null if it is not exactly one JSON object.

    In the rare case that the parser may have rejected a payload for its size or normalized its numeric
    timestamp, the payload is rewritten and parsed again.
    """
    rewritten_sql = "payload"
    for pattern, replacement in (_QUOTE_NUMBERS, _DETACH_NESTED, _SHORTEN_KEYS):
        rewritten_sql = (
            f"regexp_replace({rewritten_sql}, r'{pattern}', '{replacement}')"
        )

    def reparse_if_needed(raw_fields: Column) -> Column:
        maybe_oversized = raw_fields.isNull() & expr(
            f"octet_length(payload) > {_MAX_SAFE_PAYLOAD_BYTES}"
        )
        raw_time = raw_fields["transaction_dt"]
        is_numeric_time = ~raw_time.contains(" ") & raw_time.rlike(
            r'\A"?-?(\d|Infinity)'
        )
        return when(
            maybe_oversized | is_numeric_time, _parse_raw_fields(rewritten_sql)
        ).otherwise(raw_fields)

    return messages.withColumn(
        "_texts",
        explode(transform(array(_parse_raw_fields("payload")), reparse_if_needed)),
    )


def _parse_raw_fields(payload_sql: str) -> Column:
    """Parse the JSON from the expression `payload_sql` into a struct of strings, or null if it is invalid.

    `from_json` stops after the first value and ignores trailing content. There is none if the payload's only
    closing brace is its last character, which is the usual case. Any other payload is wrapped in an envelope,
    `{"items": [<payload>, <sentinel>]}`, with the payload's hash as the sentinel. The payload is a single value
    only if the sentinel is parsed as the second of exactly two items.
    """
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    sentinel = "CAST(xxhash64(payload) AS STRING)"
    envelope = f"""concat('{{"items":[', {payload_sql}, ',{{"card_id":', {sentinel}, '}}]}}')"""
    return expr(
        f"""if(octet_length(substring_index(payload, '}}', 1)) + 1 >= octet_length(payload),
               get(filter(array(from_json({payload_sql}, '{_RAW_PAYLOAD_SCHEMA}', map({options}))), p -> p.broken IS NULL), 0),
               get(get(filter(array(from_json({envelope}, '{_ENVELOPE_SCHEMA}', map({options}))),
                              e -> e.broken IS NULL AND size(e.items) = 2 AND get(e.items, 1).card_id = {sentinel}),
                       0).items, 0))"""
    )
