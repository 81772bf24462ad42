"""Strict JSON validation and member lookup, with no limit on depth, width or length.

Regular expressions validate each token and its neighbours, but cannot check that brackets balance.
For that, the text is split at every bracket, treating a comma as a closing plus an opening bracket.
A bracket's depth is derived from its index among all brackets and among those of the same direction.
Sorted by depth, the brackets of valid JSON form flat containers, which a regular expression can match.

An *outline* is minified JSON in which each member of the outer levels is enclosed in the control character
``chr(depth)``. Valid JSON contains no raw control characters, so members can be found by simple search.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import json_patterns as P


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def minify_json(text: Column) -> Column:
    """Remove the whitespace between tokens in valid JSON ``text``."""
    return F.regexp_replace(text, P.NEXT_UNQUOTED_WHITESPACE, "$1")


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value."""
    is_valid_container = F.when(
        text.rlike(P.VALID_TOKEN_SEQUENCE),
        _is_balanced(_extract_brackets(minify_json(text))),
    )
    return F.coalesce(is_valid_container, text.rlike(P.TOP_LEVEL_SCALAR), F.lit(False))


def build_outline(text: Column, levels: int = 1) -> Column:
    """Build the outline of a strict JSON object or array down to depth ``levels``; return NULL for other input.

    Redundant escapes are decoded, so equal strings have the same representation. Unpaired surrogates
    are not valid characters and stay escaped.
    """

    def add_depth_marker(bracket: Column) -> Column:
        token, depth = bracket["piece"], bracket["depth"]
        marker = F.when(depth <= levels, F.char(depth)).otherwise("")
        closing_token = F.concat(marker, F.replace(token, F.lit(P.BEFORE_COMMA)))
        marked_token = F.when(_is_closing_token(token), closing_token).otherwise(
            F.overlay(token, marker, 2, 0)
        )
        return F.struct(bracket["place"], marked_token.alias("piece"))

    def assemble_outline(brackets: Column) -> Column:
        return F.when(
            _is_balanced(brackets),
            F.array_join(
                F.sort_array(F.transform(brackets, add_depth_marker))["piece"], ""
            ),
        )

    return F.when(
        text.rlike(P.VALID_TOKEN_SEQUENCE),
        bind_once(
            _extract_brackets(_normalize_escapes(minify_json(text))), assemble_outline
        ),
    )


def get_member(outline: Column, depth: int, name: str) -> Column:
    """Return the last value for key ``name`` in an outlined object at ``depth``, or an empty string if absent.

    ``name`` must be an identifier.
    """
    return F.regexp_extract(outline, rf'(?s)\A.*\x0{depth}"{name}":([^\x0{depth}]*)', 1)


def get_keys_and_values(outline: Column, depth: int) -> tuple[Column, Column]:
    """Return the keys and outlined values of an outlined object at ``depth``, including duplicate keys."""
    member_pattern = F.lit(rf"[{{,]\x0{depth}({P.STRING}):([^\x0{depth}]*)\x0{depth}")
    return F.regexp_extract_all(outline, member_pattern, 1), F.regexp_extract_all(
        outline, member_pattern, 2
    )


def get_elements(outline: Column, depth: int) -> Column:
    """Return the outlined elements of an outlined array at ``depth``."""
    return F.regexp_extract_all(
        outline, F.lit(rf"[\[,]\x0{depth}([^\x0{depth}]+)\x0{depth}"), 1
    )


def outline_to_json(outline: Column) -> Column:
    """Convert an outline to minified JSON by stripping its depth markers."""
    return F.regexp_replace(outline, r"[\x01-\x08]", "")


def _is_closing_token(token: Column) -> Column:
    return token.isin("]", "}", P.BEFORE_COMMA)


def _extract_brackets(text: Column) -> Column:
    """Split a minified container into one struct per bracket, sorted by depth and then position.

    Each struct holds the ``depth``, position (``place``) and token text (``piece``).
    """
    lines = F.replace(F.regexp_replace(text, P.NEXT_BRACKET, "\n$1)\n$2"), F.lit("\n)"))
    tokens = F.split(F.substr(lines, F.lit(2)), "\n")

    def compute_depths(indexed_tokens: Column, closing: bool) -> Column:
        def with_depth(bracket: Column, rank: Column) -> Column:
            position = bracket["place"]
            depth = position - 2 * rank if closing else 2 * rank - position + 1
            return F.struct(
                depth.alias("depth"),
                position.alias("place"),
                bracket["piece"].alias("piece"),
            )

        return F.transform(
            F.filter(
                indexed_tokens,
                lambda bracket: _is_closing_token(bracket["piece"]) == closing,
            ),
            with_depth,
        )

    return bind_once(
        F.transform(
            tokens,
            lambda token, position: F.struct(
                position.alias("place"), token.alias("piece")
            ),
        ),
        lambda indexed_tokens: F.sort_array(
            F.concat(
                compute_depths(indexed_tokens, closing=False),
                compute_depths(indexed_tokens, closing=True),
            )
        ),
    )


def _is_balanced(brackets: Column) -> Column:
    return F.array_join(brackets["piece"], "\n").rlike(P.FLAT_CONTAINERS)


def _normalize_escapes(text: Column) -> Column:
    def normalize_segment(segment: Column) -> Column:
        decoded = F.to_json(F.parse_json(F.concat(F.lit('"'), segment, F.lit('"'))))
        return (
            F.when(
                segment.rlike(rf"\A{P.REDUNDANT_ESCAPE}"),
                F.regexp_extract(decoded, '(?s)"(.*)"', 1),
            )
            .when(segment.startswith("\\u"), F.translate(segment, "ABCDEF", "abcdef"))
            .otherwise(segment)
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(P.NEXT_ESCAPE_SEGMENT), 0),
            normalize_segment,
        ),
        "",
    )
