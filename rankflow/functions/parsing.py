"""Parse free-text source columns into typed values. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.binding import let

# A cast alone would also accept tabs around a number, and dates without a time.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PAY_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Fast path for typical payloads: two-level objects with no whitespace, arrays, decimals or escapes.
_STRING_CHARS_PATTERN = r'[^"\\\x00-\x1F]*+'
_SCALAR_PATTERN = rf'(?:"{_STRING_CHARS_PATTERN}"|0|[1-9][0-9]*+|true|false|null)'
_FIELD_PATTERN = rf'"{_STRING_CHARS_PATTERN}":{_SCALAR_PATTERN}'
_NON_CID_FIELD_PATTERN = rf'(?!"cid"){_FIELD_PATTERN}'
_NON_PAGE_MEMBER_PATTERN = rf'(?!"cur_pg")"{_STRING_CHARS_PATTERN}":(?:\{{{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\}}|{_SCALAR_PATTERN})'
_CID_PATTERN = rf'"cid":("?)((?<="){_STRING_CHARS_PATTERN}|[1-9][0-9]*+)\1'
_PAGE_PATTERN = rf'"cur_pg":\{{(?:{_NON_CID_FIELD_PATTERN},)*+{_CID_PATTERN}(?:,{_NON_CID_FIELD_PATTERN})*+\}}'
_FAST_PATH_PAYLOAD_PATTERN = rf"\A\{{(?:{_NON_PAGE_MEMBER_PATTERN},)*+{_PAGE_PATTERN}(?:,{_NON_PAGE_MEMBER_PATTERN})*+\}}\z"

_NUMERIC_CID_PATTERN = (
    r'("cid"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


def parse_strict_json(text: Column, schema_ddl: str) -> Column:
    """Parse text into a struct; return null unless it is exactly one JSON object of the schema.

    Spark's parser ignores trailing content after a complete object. To detect it, the text is
    wrapped in an array, followed by a sentinel holding the text's hash, which the input cannot
    forge. The sentinel must be parsed as the second and last element.
    """
    sentinel_hash = F.xxhash64(text)
    parsed = F.from_json(
        F.concat(
            F.lit('{"items":['), text, F.lit(',{"_seal":'), sentinel_hash, F.lit("}]}")
        ),
        f"items array<struct<{schema_ddl}, _seal bigint>>, unparsed string",
        {
            "columnNameOfCorruptRecord": "unparsed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_valid = wrapper.unparsed.isNull() & (
            F.get(wrapper.items, 1)["_seal"] == sentinel_hash
        )
        return F.when(is_valid, F.get(wrapper.items, 0).dropFields("_seal"))

    return let(parsed, unwrap_if_valid)


def content_id(payload: Column) -> Column:
    """Extract ``$.cur_pg.cid`` as a string; return null if it is missing or the JSON is malformed.

    Numeric IDs keep their original text. A single regex validates typical payloads and extracts
    the ID; only the remaining payloads fall back to the JSON parser.
    """
    fast_path_cid = F.nullif(
        F.regexp_extract(payload, _FAST_PATH_PAYLOAD_PATTERN, 2), F.lit("")
    )
    quoted_cid_payload = F.regexp_replace(payload, _NUMERIC_CID_PATTERN, '$1"$2"')
    parsed = let(
        quoted_cid_payload,
        lambda text: parse_strict_json(text, "cur_pg struct<cid: string>"),
    )
    may_have_cid = F.get_json_object(payload, "$.cur_pg.cid").isNotNull()
    return F.coalesce(fast_path_cid, F.when(may_have_cid, parsed.cur_pg.cid))


def display_slot(item_idx: Column) -> Column:
    """Parse a 0-based index into a 1-based slot; return null unless it is a 32-bit integer."""
    return F.when(
        item_idx.rlike(_INTEGER_PATTERN), item_idx.try_cast("int").cast("long") + 1
    )


def pay_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``; return null if invalid."""
    return F.when(text.rlike(_PAY_TIME_PATTERN), text.try_cast("timestamp_ntz"))
