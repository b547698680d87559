"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so the optimizer does not inline it into downstream filters and projections."""
    return F.explode(F.array(expr))


def prevent_inlining_each(exprs: Mapping[str, Column]) -> Column:
    """Like `prevent_inlining`, but for several new columns in a single `select`."""
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
    )


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping of literals or columns, returning null if it is absent."""
    (first_key, first_value), *remaining = mapping.items()
    case_expr = F.when(key == first_key, first_value)
    for other_key, value in remaining:
        case_expr = case_expr.when(key == other_key, value)
    return case_expr


def distinct_sketch(col: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch (at most 16 KB, about 1% error)."""
    return F.hll_sketch_agg(col, 14)


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse JSON into a struct of `body` and `complete` (true if the text is exactly one value).

    Spark's parser stops after the first value, so a trailing field forces it to read to the end.
    """
    wrapped = F.concat(F.lit('{"body":'), text, F.lit(',"complete":true}'))
    return F.from_json(wrapped, f"body {schema}, complete boolean", STRICT_JSON_OPTIONS)
