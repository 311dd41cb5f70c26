"""PII detection and masking using regex patterns supplemented by a trained tagger."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from yearling.llm.frames import annotate_texts
from yearling.llm.pii_labels import weak_labels
from yearling.llm.pii_patterns import KINDS, extract_digits, pattern_spans
from yearling.llm.tagger import SPANS_TYPE, Span, Tagger, fit_tagger

# Per-kind validation rules that a predicted span must pass to be accepted.
_MIN_DIGITS = {"card": 13, "phone": 10}
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(r"\w(@|[\[(]at[\])])[\w-]+\.\w", re.IGNORECASE),
    "ip": re.compile(r"^[0-9]{1,3}(\[\.\][0-9]{1,3}){3}$"),
}
_LETTER = re.compile("[A-Za-z]")
_UNMATCHED_RUN = re.compile(b"\0+")
_CHUNK_BYTES = 2**20


def fit_pii_tagger(docs: DataFrame, max_docs: int = 2_000) -> Tagger:
    """Train a PII tagger on weak labels from a sample of `max_docs` documents.

    To train on manually labelled spans of any kind, call `fit_tagger` instead.
    """
    return fit_tagger(weak_labels(docs, max_docs), KINDS)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `pattern_spans` (regex matches) and `pii_spans` (regex matches plus tagger predictions).

    Spans are end-exclusive code point ranges, sorted by start. The tagger scans the full text, but
    only the parts of its spans not covered by a regex match are added. Null texts have no spans.
    """
    schema = f"pattern_spans {SPANS_TYPE}, pii_spans {SPANS_TYPE}"
    return annotate_texts(
        docs, lambda texts: _detect_spans(texts, tagger), schema, _CHUNK_BYTES
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null texts stay null.
    """

    def mask(texts: pa.Array):
        _, spans = _detect_spans(texts, tagger)
        return [
            [
                text and _mask_spans(text, doc_spans)
                for text, doc_spans in zip(texts.to_pylist(), spans)
            ]
        ]

    return annotate_texts(docs, mask, "text string", _CHUNK_BYTES)


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    matched, combined = [], []
    for text, predicted in zip(texts.fill_null("").to_pylist(), tagger.spans(texts)):
        matched.append(pattern_spans(text))
        extra_spans = [
            s
            for s in _subtract_matched_spans(text, predicted, matched[-1])
            if _is_plausible(text, *s)
        ]
        combined.append(sorted(matched[-1] + extra_spans, key=lambda span: span[1]))
    return matched, combined


def _subtract_matched_spans(
    text: str, predicted: list[Span], matched: list[Span]
) -> Iterator[Span]:
    """Yield the parts of predicted spans not covered by matched spans, with whitespace trimmed."""
    if not predicted:
        return
    covered = bytearray(len(text))
    for _, start, end in matched:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in predicted:
        for run in _UNMATCHED_RUN.finditer(covered, start, end):
            value = text[run.start() : run.end()]
            if value.strip():
                yield kind, run.end() - len(value.lstrip()), run.start() + len(
                    value.rstrip()
                )


def _is_plausible(text: str, kind: str, start: int, end: int) -> bool:
    if kind in _MIN_DIGITS:
        letter_match = _LETTER.search(text, max(start - 1, 0), end + 1)
        return (
            len(extract_digits(text[start:end])) >= _MIN_DIGITS[kind]
            and not letter_match
        )
    return kind not in _PLAUSIBILITY_PATTERNS or bool(
        _PLAUSIBILITY_PATTERNS[kind].search(text[start:end])
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
