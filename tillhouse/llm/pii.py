"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, digits, URL schemes and
context keywords. A small parser runs only at those anchors to find span boundaries and validate
each candidate. Runtime is linear in text length, and no shuffle is needed.
"""

from collections import defaultdict
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii_parsers import KINDS, Anchor
from tillhouse.llm.texts import apply_text_udf

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `spans`, with the `kind` and the `start` and `end` code point offsets of each PII match.

    End offsets are exclusive. Spans are sorted by kind, in `KINDS` order, then by start. Within a
    kind, spans never overlap and candidates that fail validation are not rescanned. A card or phone
    number that fails only because of adjacent numbers is reported as an `embedded` kind. A null or
    empty text has no spans. All rows are returned, and an existing `spans` column is overwritten.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(partial(_find_spans, _build_automaton()), _SPANS_TYPE, text_col),
    )


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    redacted = apply_text_udf(
        partial(_redact_text, _build_automaton()), pa.string(), text_col
    )
    return docs.withColumn(text_col, F.when(F.isnotnull(text_col), redacted))


def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for name, kind in KINDS.items():
        for anchor in kind.anchors:
            kinds_by_anchor[anchor].append(name)
    automaton = ahocorasick.Automaton()
    for anchor, names in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), names))
    automaton.make_automaton()
    return automaton


def _find_spans(
    automaton: ahocorasick.Automaton, raw: bytes
) -> list[tuple[str, int, int]]:
    text = raw.decode(errors="replace")
    spans_by_kind = {name: [] for name in KINDS}
    min_starts = dict.fromkeys(KINDS, 0)
    for last_idx, (length, names) in automaton.iter(
        raw.lower().decode(errors="replace")
    ):
        start = last_idx + 1 - length
        for name in names:
            if start < min_starts[name]:
                continue
            if candidate := KINDS[name].expand(
                text, Anchor(start, last_idx + 1, min_starts[name])
            ):
                min_starts[name] = candidate.end
                if candidate.is_valid:
                    spans_by_kind[name].append((name, candidate.start, candidate.end))
    return [span for spans in spans_by_kind.values() for span in spans]


def _redact_text(automaton: ahocorasick.Automaton, raw: bytes) -> str:
    text = raw.decode(errors="replace")
    parts, cursor = [], 0
    for name, start, end in sorted(
        _find_spans(automaton, raw), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{name.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
