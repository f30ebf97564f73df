"""Parse HTML forms with Spark's built-in regex functions.

Possessive quantifiers keep matching linear in the page size and avoid deep recursion.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_NAME_BOUNDARY = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"

# Markup patterns, in order of precedence. Only form and input tags are extracted; the other
# patterns are consumed so that their contents are not mistaken for tags.
_MARKUP = "(?is)" + "|".join(
    (
        rf"(<(?:/?form|input){_TAG_NAME_BOUNDARY}{_ATTRIBUTES}>)",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style|textarea|title){_TAG_NAME_BOUNDARY}{_ATTRIBUTES}.*?(?:</\2{_TAG_NAME_BOUNDARY}|\z)",
        rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}",
        r"<[!?][^>]*+",
    )
)

# Matches a character reference, or plain text up to the next ampersand.
_TEXT_TOKEN = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]++[;=]?|&|[^&]++"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def extract_first_form_tags(html: Column) -> Column:
    """Return the start tag of the page's first form, followed by that form's input tags.

    An unclosed form extends to the end of the text. Returns null if the page has no form.
    """

    def slice_from_form_start(tags: Column) -> Column:
        return F.slice(tags, _find_first_tag_position(tags, "form"), F.size(tags))

    def select_form_and_inputs(tags: Column) -> Column:
        end = F.coalesce(_find_first_tag_position(tags, "/form") - 1, F.size(tags))
        return F.filter(
            F.slice(tags, 1, end), lambda tag, i: (i == 0) | _is_tag(tag, "input")
        )

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_MARKUP), 1), lambda tag: tag != ""
    )
    return F.transform(
        F.transform(F.array(tags), slice_from_form_start), select_form_and_inputs
    )[0]


def extract_raw_attribute(tag: Column, name: str) -> Column:
    """Return the undecoded value of the tag's first ``name`` attribute, or null if absent.

    An attribute with no value yields an empty string.
    """
    name_pattern = rf"[\s/]*+{name}(?![^\s/>=])"
    value_pattern = (
        r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<=[\s=])[^\s>]*+|)"""
    )
    pattern = rf"(?i)\A<[^\s/>]++(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}{value_pattern}"
    return F.get(F.regexp_extract_all(tag, F.lit(pattern), 1), 0)


def decode_attribute(value: Column) -> Column:
    """Decode the character references in an attribute value, non-recursively."""
    tokens = F.regexp_extract_all(value, F.lit(_TEXT_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _is_tag(tag: Column, name: str) -> Column:
    return tag.rlike(rf"(?i)\A<{name}{_TAG_NAME_BOUNDARY}")


def _find_first_tag_position(tags: Column, name: str) -> Column:
    position = F.array_position(F.transform(tags, lambda tag: _is_tag(tag, name)), True)
    return F.when(position > 0, position)


def _decode_token(piece: Column) -> Column:
    # Spark map lookups are linear scans, so put the shorter, more common entity names first.
    named_entities = {f"&{name}": html5[name] for name in sorted(html5, key=len)}
    return (
        F.when(~piece.startswith("&"), piece)
        .when(piece.startswith("&#"), _decode_numeric_entity(piece))
        .otherwise(F.coalesce(_constant_map(named_entities)[piece], piece))
    )


def _decode_numeric_entity(piece: Column) -> Column:
    digits = F.regexp_extract(piece, r"\A&#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    is_hexadecimal = F.substring(piece, 3, 1).isin("x", "X")
    code_point = (
        F.when(is_hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    # HTML interprets numeric references 128 to 159 as Windows-1252.
    cp1252_chars = {
        str(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
    }
    return F.coalesce(
        _constant_map(cp1252_chars)[code_point.cast("string")],
        F.when(is_valid, F.decode(utf32, "UTF-32")),
        F.lit(_REPLACEMENT_CHARACTER),
    )


def _constant_map(entries: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), "map<string,string>")
