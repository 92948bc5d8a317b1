"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the text they belong to.  Here the
whole text is encoded once, every token is mapped to its span of characters, and the spans are
joined to the sections' intervals.  A token that crosses a border goes to one section by a stated
rule: that of its first character, its last, or its middle.  The counts of sections that tile a text
thus add up to the text's own count.

Null and empty texts have one empty section without tokens.  Rows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents
from sedge.llm.tokens import default_vocabulary, encode, token_bytes

RULES = ("first", "last", "middle")
Sections = Callable[[str], np.ndarray]


def line_sections(text: str) -> np.ndarray:
    """Every line with its line feed, as ``[start, end)`` in characters."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.stack([np.append(0, ends[:-1]), ends], 1)


def token_spans(vocabulary: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of every token and the end of its last; tokens may share a character."""
    ends = np.cumsum(token_bytes(vocabulary)[encode(vocabulary, text)])
    character = np.cumsum((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)
    return character[np.append(0, ends[:-1])] - 1 if len(ends) else ends, character[ends - 1] if len(ends) else ends


def count_tokens(vocabulary: str, text: str, sections: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section; sections are sorted and don't overlap.  Tokens outside all of them count nowhere."""
    start, end = token_spans(vocabulary, text)
    at = {"first": start, "last": end - 1, "middle": (start + end - 1) // 2}[rule]
    # Empty sections hold no character, so tokens are looked up among the others.
    filled = np.flatnonzero(sections[:, 1] > sections[:, 0])
    counts = np.zeros(len(sections), dtype=np.int64)
    if len(filled) and len(at):
        place = np.searchsorted(sections[filled, 0], at, "right") - 1
        inside = (place >= 0) & (at < sections[filled, 1][place])
        counts[filled] = np.bincount(place[inside], minlength=len(filled))
    return counts


def section_tokens(docs: DataFrame, vocabulary: str, sections: Sections = line_sections, rule: str = "first") -> DataFrame:
    """``doc_id, section, start_char, end_char, n_tokens``: one row per section of every document."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}: {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                bounds = [sections(text) for text in texts]
                counts = [count_tokens(vocabulary, text, b, rule) for text, b in zip(texts, bounds)]
                sizes = [len(b) for b in bounds]
                spans = np.concatenate(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                     pa.array(spans[:, 0].astype(np.int64)), pa.array(spans[:, 1].astype(np.int64)), pa.array(np.concatenate(counts))],
                    ["doc_id", "section", "start_char", "end_char", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, section int, start_char long, end_char long, n_tokens long"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of the documents table."""
    return section_tokens(documents(spark, folder), default_vocabulary())
