"""Weak supervision for generating PII span labels from an unlabelled corpus.

Some excerpts are labelled by the regex patterns. Others are augmented with synthetic PII in varied
formats, or with hard negatives, so that the tagger generalises beyond the patterns.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from yearling.llm.frames import map_chunks, sample, stored, valid_text
from yearling.llm.pii_patterns import pattern_spans
from yearling.llm.tagger import SPANS_TYPE, Span

# Templates by PII kind. Placeholders: D = digit, O = octet (0-255), X = hex digit, W = word.
PII_TEMPLATES = {
    "email": [
        *("W@W.com", "W.W@W.org", "W.DD@WD.W.com", "W_WD@W-W.net"),
        *("W[at]W.com", "W(at)W.W.org"),
    ],
    "ip": ["O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O"],
    "card": [
        "D" * 15,
        "D" * 16,
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD DDDDDD DDDDD",
    ],
    "phone": [
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "+D-DDD-DDD-DDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    *(
        "O",
        "DDDD",
        "DDDDD",
        "DDDDDDD",
        "(DDDD)",
        "+O",
        "O%",
        "$O.DD",
        "O,DDD,DDD",
        "D.D.",
        "D.O.D",
    ),
    *(
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "DD/DD/DDDD",
        "DDDD-DDDD",
        "DDDD-DD-DD DD:DD:DD",
        "O O O O O",
    ),
    *(
        "X" * 12,
        f'"{"X" * 32}"',
        "W.W.com",
        "https://W.org/W",
        "@W",
        "W @ O",
        "W-W",
        "[O]",
        "(W)",
    ),
]

_CONTEXT_CHARS = 24
_NUMBER = re.compile("[0-9]+")
# The patterns miss numbers that run together, which would introduce false-negative labels.
_LONG_DIGIT_RUN = re.compile("(?:[0-9][ ().-]{0,2}){20}")
_WORD = re.compile("[A-Za-z]{2,10}")


def weak_labels(
    docs: DataFrame, max_docs: int = 2_000, excerpts: int = 8_000
) -> DataFrame:
    """Generate about `excerpts` rows of `text` and `spans` from `max_docs` sampled documents."""
    sampled_ids = sample(docs.select("doc_id"), max_docs, "doc_id")
    excerpts_per_doc = -(-excerpts // max(sampled_ids.count(), 1))
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "semi"
    )

    def label_chunk(chunk: pa.RecordBatch):
        rows = [
            row
            for text in chunk["text"].to_pylist()
            for row in _training_excerpts(text or "", excerpts_per_doc)
        ]
        return [text for text, _ in rows], [spans for _, spans in rows]

    labelled = map_chunks(
        sampled_docs.select(valid_text()),
        label_chunk,
        f"text string, spans {SPANS_TYPE}",
    )
    # Materialise here: another Python step in the same task would start a second worker per core.
    return stored(labelled, "weak-labels")


def _training_excerpts(text: str, count: int) -> Iterator[tuple[str, list[Span]]]:
    """Yield labelled excerpts around up to `count` numbers, then `count` with synthetic values."""
    rng = random.Random(text)
    # Skip checksums: the tagger cannot learn them, and a mistyped card number is still PII.
    spans = pattern_spans(text, checksums=False)
    number_starts = [match.start() for match in _NUMBER.finditer(text)]
    for pos in rng.sample(number_starts, min(len(number_starts), count)):
        low, high = max(pos - _CONTEXT_CHARS, 0), pos + 2 * _CONTEXT_CHARS
        overlapping = [span for span in spans if span[1] < high and span[2] > low]
        low, high = min([low, *(s[1] for s in overlapping)]), max(
            [high, *(s[2] for s in overlapping)]
        )
        if not _LONG_DIGIT_RUN.search(text, low, high):
            yield text[low:high], [
                (kind, start - low, end - low) for kind, start, end in overlapping
            ]

    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        prefix_len = rng.randrange(2 * _CONTEXT_CHARS)
        context = re.sub("[0-9@]", "", text[max(pos - 2 * _CONTEXT_CHARS, 0) : pos])
        excerpt = context[:prefix_len] + rng.choice(["", "", "", ":", "."])
        synthetic_spans = []
        # PII values are often adjacent, for example in signatures or tables.
        for kind in rng.choices(list(PII_TEMPLATES), k=rng.choice([0, 1, 2])) or [None]:
            value = _fill_template(
                rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
                context,
                rng,
            )
            excerpt += rng.choice("    \n") + value
            synthetic_spans += (
                [(kind, len(excerpt) - len(value), len(excerpt))] if kind else []
            )
        excerpt += (
            rng.choice([" ", " ", " ", "\n", ", ", ". ", "! "]) + context[prefix_len:]
        )
        yield excerpt, synthetic_spans


def _fill_template(template: str, context: str, rng: random.Random) -> str:
    words = _WORD.findall(context) or ["mail"]
    choices = {"D": string.digits, "O": range(256), "X": "0123456789abcdef", "W": words}
    return "".join(str(rng.choice(choices.get(symbol, symbol))) for symbol in template)
