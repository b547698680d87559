"""Detect credentials in text, including under any number of nested encodings.

The scan is a breadth-first search from the original text. Each queued text is scanned and decoded
by one layer, and unseen results are enqueued until the queue is empty. Findings are mapped back
through each layer to the span of the original text that encodes them.
"""

import re
from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillmap.llm.texts import map_texts
from tillmap.llm.wrappings import DecodedText, decode_layer

# Secret kind -> (regex, minimum length of its capture group).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in RULES.items()
}
_COMBINED_PATTERN = "|".join(pattern for pattern, _ in RULES.values())
_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, layers: array<string>>>, "
    "complete boolean"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_MAX_EXPANSION_RATIO = 16


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str | Column] = ("doc_id",),
    max_decoded: int = 1 << 25,
) -> DataFrame:
    """Scan each row's full text and return the `keep` columns, `findings` and `complete`.

    Each finding has a `kind` from `RULES`, a `start` and exclusive `end` in code points, and its
    encoding `layers`, outermost first. Findings without layers are the leftmost non-overlapping
    matches of each kind in the original text. Findings are deduplicated and sorted by start, kind
    and end.

    To guard against decompression bombs, decoded output per text is capped at `max_decoded`
    characters plus 16 times the text's length. If the cap is exceeded, `complete` is false and the
    text should be treated as unsafe.

    Null or empty texts have no findings. Duplicate rows produce duplicate results, and other
    columns are ignored.
    """
    return map_texts(docs, partial(_scan_texts, max_decoded=max_decoded), _SCHEMA, keep)


def _scan_texts(texts: pa.StringArray, max_decoded: int) -> tuple[pa.Array, pa.Array]:
    has_match = pc.match_substring_regex(texts, _COMBINED_PATTERN).to_pylist()
    results = [
        _scan_layers(*args, max_decoded) for args in zip(texts.to_pylist(), has_match)
    ]
    findings, complete = zip(*results)
    return pa.array(findings, pa.list_(_FINDING_TYPE)), pa.array(complete)


def _scan_layers(
    text: str, has_match: bool, max_decoded: int
) -> tuple[list[tuple], bool]:
    """Return the findings across all layers of a text, and whether the scan was complete.

    The undecoded text is only scanned if it passed the regex prefilter (`has_match`).
    """
    budget = max_decoded + _MAX_EXPANSION_RATIO * len(text)
    complete = True
    findings, seen = {}, set()
    queue: deque[tuple[str, tuple[DecodedText, ...], tuple]] = deque([(text, (), ())])
    while queue:
        layer, steps, offsets = queue.popleft()
        if has_match or steps:
            for finding in _find_matches(layer, steps):
                findings.setdefault(finding, [step.encoding for step in steps])
        for step in decode_layer(layer, budget):
            # The same text at the same offsets means a cycle, or the same steps in another order.
            step_offsets = offsets if step.offset is None else (*offsets, step.offset)
            if (step.text, step_offsets) in seen or any(
                step.text == outer.text for outer in steps
            ):
                continue
            if len(step.text) > budget:
                complete, budget = False, budget // 2
                continue
            budget -= len(step.text)
            seen.add((step.text, step_offsets))
            queue.append((step.text, (*steps, step), step_offsets))
    spans = sorted(
        findings, key=lambda span: (span[1], list(RULES).index(span[0]), span[2])
    )
    return [(*span, findings[span]) for span in spans], complete


def _find_matches(
    layer: str, steps: tuple[DecodedText, ...]
) -> list[tuple[str, int, int]]:
    """Return the matches in one layer, with their spans mapped back to the original text."""
    matches = [
        (kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(layer)
        if len(match[1]) >= RULES[kind][1]
    ]
    if not matches:
        return []
    kinds, *spans = zip(*matches)
    spans = np.array(spans)
    for step in reversed(steps):
        spans = step.source(spans)
    return list(zip(kinds, *spans.tolist()))
