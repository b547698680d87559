"""Assemble CSV lines into records, processing input splits in parallel without a shuffle.

Quoted fields may contain line breaks, so a split's first line does not necessarily start a record.
Each split is parsed speculatively as if it does, which is correct unless the previous split ends
inside quotes. The few splits where this assumption fails are reparsed afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmap.sources.scratch import materialize

SPLIT_KEY = ["uri_key", "split"]

# A quote opens a quoted field only as the field's first character; elsewhere it is a literal.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_END_OF_RECORD = rf'\A{_QUOTED_TEXT}"[^,]*+(?:,{_FIELD})*+\z'

_FRAGMENT_SCHEMA = "uri_key long, split long, piece long, rank long, text string, begins boolean, closed boolean"


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"))
    return F.when(record.contains('"'), fields).otherwise(F.split(text, ","))


def count_fields(record: Column) -> Column:
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(split_raw_fields(record))).otherwise(
        n_commas + 1
    )


def unquoted(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    text = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), text).otherwise(field)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside quotes and so continues on the next line."""
    return line.contains('"') & ~line.rlike(_WHOLE_RECORD)


def assemble_record_fragments(lines: DataFrame) -> DataFrame:
    """Group the lines of a text scan (`uri_key`, `split`, `text`) into record fragments.

    A fragment is a blank line or the portion of a record within one split. `begins` and `closed`
    indicate whether it contains the record's start and end. `rank` is the 1-based position among
    the records that start in the split, and 0 for other fragments.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            yield from _assemble_split_fragments(
                pa.Table.from_batches(batches), resumed=False
            ).to_batches()

    return _with_quote_transitions(lines).mapInArrow(parse_partition, _FRAGMENT_SCHEMA)


def merge_fragments_across_splits(fragments: DataFrame, files: DataFrame) -> DataFrame:
    """Return the fragments, merging records that cross split boundaries in the given files."""

    def reparse_split(split: pa.Table) -> pa.Table:
        return _assemble_split_fragments(split.sort_by("line"), resumed=True)

    lines = (
        fragments.join(files, "uri_key", "left_semi")
        .select(
            *SPLIT_KEY,
            "piece",
            F.posexplode(F.split("text", "\n")).alias("line", "text"),
        )
        .selectExpr(*SPLIT_KEY, "shiftleft(piece, 32) + line AS line", "text")
        .transform(_with_quote_transitions)
    )
    splits_to_reparse = materialize(_find_splits_starting_in_quotes(lines))
    lines_to_reparse = lines.join(splits_to_reparse, SPLIT_KEY, "left_semi")
    reparsed = lines_to_reparse.groupBy(*SPLIT_KEY).applyInArrow(
        reparse_split, _FRAGMENT_SCHEMA
    )
    fragments = fragments.join(splits_to_reparse, SPLIT_KEY, "left_anti").union(
        materialize(reparsed)
    )
    is_complete = F.expr("begins AND closed")
    return fragments.filter(is_complete).unionByName(
        materialize(_concat_fragments(fragments.filter(~is_complete)))
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes when starting outside (`opens`) or inside (`stays_open`).

    Each line therefore preserves the quote state, toggles it, or resets it to a fixed value. The
    state after a sequence of lines is the last reset value with all later toggles applied.
    """
    text = F.col("text")
    return lines.select(
        "*",
        ends_inside_quotes(text).alias("opens"),
        (~text.contains('"') | ~text.rlike(_END_OF_RECORD)).alias("stays_open"),
    )


def _assemble_split_fragments(lines: pa.Table, resumed: bool) -> pa.Table:
    """Group each split's lines into fragments. If `resumed`, every split starts inside quotes."""
    key, split, opens, stays_open = (
        np.array(lines[c]) for c in (*SPLIT_KEY, "opens", "stays_open")
    )
    is_first = np.r_[True, (key[1:] != key[:-1]) | (split[1:] != split[:-1])]
    opens[is_first] = stays_open[is_first] = (stays_open if resumed else opens)[
        is_first
    ]

    toggles = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(key)), 0)
    )
    open_after = opens[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1)
    open_before = np.where(is_first, resumed, np.roll(open_after, 1))

    starts = np.flatnonzero(is_first | ~open_before)
    offsets = np.r_[starts, len(key)].astype(np.int32)
    text = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["text"].combine_chunks()), "\n"
    )
    is_record = ~open_before[starts] & ~np.array(pc.is_in(text, pa.array(["", "\r"])))
    running_count = np.cumsum(is_record)
    count_before_split = np.maximum.accumulate(
        (running_count - is_record) * is_first[starts]
    )
    return pa.table(
        {
            "uri_key": key[starts],
            "split": split[starts],
            "piece": starts,
            "rank": (running_count - count_before_split) * is_record,
            "text": text,
            "begins": ~open_before[starts],
            "closed": ~open_after[offsets[1:] - 1],
        }
    )


def _find_splits_starting_in_quotes(lines: DataFrame) -> DataFrame:
    transitions = (
        lines.groupBy(*SPLIT_KEY)
        .agg(
            F.expr(
                "max(struct(line, opens)) FILTER (WHERE opens = stays_open) AS settled"
            ),
            F.expr(
                "collect_list(line) FILTER (WHERE opens AND NOT stays_open) AS flips"
            ),
        )
        .withColumn(
            "flips", F.expr("size(filter(flips, line -> line > nvl(settled.line, -1)))")
        )
    )
    file_window = Window.partitionBy("uri_key").orderBy("split")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_counts = transitions.withColumn(
        "flips_before", F.zeroifnull(F.sum("flips").over(preceding))
    )
    reset_offset = F.last(F.expr("int(settled.opens) - flips_before"), True).over(
        preceding
    )
    states = toggle_counts.withColumn(
        "state", F.zeroifnull(reset_offset) + F.col("flips_before")
    )
    return states.filter("state % 2 = 1").select(*SPLIT_KEY)


def _concat_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments of each record; a split has at most two incomplete fragments.

    An unclosed quote may span the rest of a very large file, so such a record's text is left empty.
    """
    join_keys = [*SPLIT_KEY, "piece"]
    file_window = Window.partitionBy("uri_key").orderBy("split", "piece")
    records = (
        fragments.drop("text")
        .withColumn("record", F.count_if("begins").over(file_window))
        .withColumn(
            "closed", F.bool_or("closed").over(Window.partitionBy("uri_key", "record"))
        )
    )
    sorted_fragments = (
        "sort_array(collect_list(struct(split, text)) FILTER (WHERE closed))"
    )
    return (
        records.join(fragments.select(*join_keys, "text"), join_keys)
        .groupBy("uri_key", "record", "closed")
        .agg(
            F.expr("min(struct(split, piece, rank, begins)) AS first"),
            F.array_join(F.expr(sorted_fragments)["text"], "\n").alias("text"),
        )
        .select("uri_key", "first.*", "text", "closed")
    )
