"""Strict JSON parsing that validates the entire body at any nesting depth.

On its own, ``from_json`` ignores content after the first value, accepts an object in place of an
array and returns partial results on type mismatches. To detect these cases, the body is wrapped in
a two-element array whose second element, a random sentinel that no body can forge, must parse intact.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from jobmarket.functions.arrays import let, running_sum
from jobmarket.schemas import TEXT, build_struct

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's JSON reader fails beyond 1,000 nesting levels.
MAX_PARSE_DEPTH = 900
# Matches a bracket or the text between brackets. Brackets inside strings are treated as text.
TOKEN_PATTERN = r'(?s)[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?)++'
# Neither control character can appear unescaped in valid JSON.
PART_SEPARATOR, STILL_INVALID = "\x01", "\x02"

_SENTINEL = f"k{secrets.token_hex(16)}"


def parse_object(body: Column, schema: StructType) -> Column:
    """Parse a JSON object matching ``schema``, or return null. Extra fields are ignored."""
    sentinel_schema = StructType([*schema]).add(_SENTINEL, TEXT)

    def parse_part(part: Column, index: Column) -> Column:
        object_json = F.when(index == 0, part).otherwise(
            F.concat(F.lit('{"":'), part, F.lit("}"))
        )
        parsed = _parse_with_sentinel(
            object_json, sentinel_schema, f'{{"{_SENTINEL}":"{_SENTINEL}"}}', _SENTINEL
        )
        return let(parsed, lambda record: record.dropFields(_SENTINEL))

    without_open_brackets = F.replace(F.replace(body, F.lit("[")), F.lit("{"))
    may_exceed_depth = (
        F.octet_length(body) - F.octet_length(without_open_brackets) >= MAX_PARSE_DEPTH
    )

    def try_parse(acc: Column, should_split: Column) -> Column:
        raw_parts = F.when(
            should_split, _split_nested(body, MAX_PARSE_DEPTH)["text"]
        ).otherwise(F.array(body))
        parsed = let(
            F.transform(raw_parts, parse_part),
            lambda parts: F.when(
                F.forall(parts, lambda part: part.isNotNull()), F.get(parts, 0)
            ),
        )
        return F.when(
            acc.isNull() & (~should_split | may_exceed_depth), parsed
        ).otherwise(acc)

    # Fall back to splitting only if parsing the whole body fails.
    return F.aggregate(F.lit([False, True]), F.lit(None).cast(schema), try_parse)


def parse_array(body: Column) -> Column:
    """Parse a JSON array into string elements, or return null if the body is not a valid array."""
    return _parse_with_sentinel(body, ArrayType(TEXT), f'["{_SENTINEL}"]', 0)


def split_array_by_depth(body: Column, levels: int) -> Column:
    """Split a JSON array every ``levels`` nesting levels; return null if it is not a valid array.

    Each part has its ``text``, its ``depth`` measured in parts, and ``start`` and ``end`` positions
    in document order. The first part is the root array. Each extracted part is replaced by a
    placeholder in its parent.
    """

    def is_valid_part(part: Column) -> Column:
        return (
            F.array_size(parse_array(F.concat(F.lit("["), part["text"], F.lit("]"))))
            == 1
        )

    def null_if_invalid(parts: Column) -> Column:
        is_array = parse_array(F.get(parts, 0)["text"]).isNotNull()
        return F.when(is_array & F.forall(parts, is_valid_part), parts)

    return let(_split_nested(body, levels), null_if_invalid)


def start_of_part(element: Column) -> Column:
    """Return the ``start`` of the part a placeholder references, or null for any other element."""
    return F.regexp_extract(element, rf'^\{{"{_SENTINEL}":(\d+)}}$', 1).try_cast("int")


def _parse_with_sentinel(
    body: Column, data_type: DataType, sentinel_json: str, sentinel_key: str | int
) -> Column:
    envelope = F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f",{sentinel_json}]}}")),
        build_struct(**{_SENTINEL: ArrayType(data_type), "fault": TEXT}),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )

    def extract_value(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        trailer = F.get(parsed[_SENTINEL], 1)
        sentinel = (
            F.get(trailer, sentinel_key)
            if isinstance(sentinel_key, int)
            else trailer[sentinel_key]
        )
        return F.when(parsed["fault"].isNull() & (sentinel == _SENTINEL), value)

    return let(envelope, extract_value)


def _split_nested(body: Column, levels: int) -> Column:
    """Split nested JSON into parts, sorting tokens by part depth to make each part contiguous."""

    def nesting_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def token_to_fragments(
        token: Column, open_brackets: Column, index: Column
    ) -> Column:
        level = F.greatest(
            open_brackets, open_brackets - nesting_delta(token), F.lit(0)
        )
        depth = (level / levels).cast("int")
        boundary = F.when(
            (depth > 0) & (level % levels == 0), nesting_delta(token)
        ).otherwise(0)

        def build_fragment(depth: Column, boundary: Column, text: Column) -> Column:
            fields = {"depth": depth, "place": index, "border": boundary, "text": text}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        placeholder = build_fragment(
            depth - 1, F.lit(0), F.format_string(f'{{"{_SENTINEL}":%d}}', index)
        )
        opening = build_fragment(
            depth, boundary, F.concat(F.lit(PART_SEPARATOR), token)
        )
        return F.when(boundary == 1, F.array(placeholder, opening)).otherwise(
            F.array(build_fragment(depth, boundary, token))
        )

    def build_sorted_fragments(tokens: Column) -> Column:
        fragments_per_token = F.transform(
            running_sum(F.transform(tokens, nesting_delta)),
            lambda open_brackets, index: token_to_fragments(
                F.get(tokens, index), open_brackets, index
            ),
        )
        return F.sort_array(F.flatten(fragments_per_token))

    def assemble_parts(fragments: Column) -> Column:
        openings = F.filter(fragments, lambda fragment: fragment["border"] == 1)
        closings = F.filter(fragments, lambda fragment: fragment["border"] == -1)
        zipped = F.arrays_zip(
            F.split(F.array_join(fragments["text"], ""), PART_SEPARATOR),
            F.array_prepend(openings["depth"], 0),
            F.array_prepend(openings["place"], -1),
            F.array_prepend(closings["place"], F.size(fragments)),
        )
        return zipped.cast(
            "array<struct<text: string, depth: int, start: int, end: int>>"
        )

    sanitized = F.replace(body, F.lit(PART_SEPARATOR), F.lit(STILL_INVALID))
    return let(
        let(
            F.regexp_extract_all(sanitized, F.lit(TOKEN_PATTERN), 0),
            build_sorted_fragments,
        ),
        assemble_parts,
    )
