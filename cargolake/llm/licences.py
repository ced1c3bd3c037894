"""Licence notices in documents, recognised sentence by sentence.

Sentences are normalised (lower case, words and version numbers only) and looked
up among the known licence sentences; a notice may name its subject ("This project
is licensed under ...") and use any usual name of the licence.  The identifiers found in a text form a
sequence, in which ordered rules find licences; other sentences, such as
copyright lines, may stand between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cargolake.llm.licence_rules import NAMES, RULES, SENTENCES
from cargolake.llm.tables import as_batch, read_table, text_slices, texts_of

_END = re.compile(r"SPDX-License-Identifier:[^\n]*|[.;:!?]+(?=\s|$)|\n[ \t\r]*\n", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def normalised(sentence: str) -> tuple[str, ...]:
    return tuple(_WORD.findall(sentence.lower().replace("+", " or later")))


LONGEST_NAME = 12  # words
KNOWN = {normalised(text): name for name, text in SENTENCES.items() if "<name>" not in text}
# Sentences that name someone, by their last word.
NAMING: dict[str, list[tuple[re.Pattern, str]]] = {}
for _id, _text in SENTENCES.items():
    if "<name>" in _text:
        _before, _after = (" ".join(normalised(part)) for part in _text.split("<name>"))
        _pattern = re.compile(rf"{_before} ?(?:\S+ ){{1,{LONGEST_NAME}}}{_after}")
        NAMING.setdefault(_after.split()[-1], []).append((_pattern, _id))
LONGEST = max(len(normalised(text)) for text in SENTENCES.values()) + LONGEST_NAME
TAGGED = {("spdx", "license", "identifier", *normalised(tag)): f"{licence} notice" for licence in NAMES for tag in (licence, licence.removesuffix("-only"))}
NAMED = {" ".join(normalised(name)): f"{licence} notice" for licence, names in NAMES.items() for name in names}
_NOTICE = re.compile(
    r"(?:(?:this|the|all|our) (?:\w+ ){1,4}(?:is|are) )?(?:(?:made )?available|distributed|licensed|provided|published|released) "
    r"under (?:the )?(?:terms of (?:the )?)?(.+?)(?: (?:see|as|which|found|in) .+)?"
)


def known_sentence(words: tuple[str, ...]) -> str | None:
    """The identifier of a licence sentence or of a notice that names a licence."""
    if words in KNOWN:
        return KNOWN[words]
    if words in TAGGED:
        return TAGGED[words]
    for pattern, name in NAMING.get(words[-1], ()) if words else ():
        if pattern.fullmatch(" ".join(words)):
            return name
    notice = _NOTICE.fullmatch(" ".join(words)) if "under" in words else None
    return NAMED.get(notice[1]) if notice else None


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """Known sentences of a text with their start and end, in text order.

    A sentence may begin at any line start, as a heading above it need not end
    with a full stop.
    """
    found, start = [], 0
    for end in [*(match.end() for match in _END.finditer(text)), len(text)]:
        words: tuple[str, ...] = ()
        best, line_end = None, end
        while line_end > start:
            line = max(text.rfind("\n", start, line_end - 1) + 1, start)
            words = normalised(text[line:line_end]) + words
            if len(words) > LONGEST:
                break
            if name := known_sentence(words):
                best = (name, line, end)
            line_end = line
        if best:
            name, first, last = best
            inner = text[first:last]
            found.append((name, first + len(inner) - len(inner.lstrip()), first + len(inner.rstrip())))
        start = end
    return found


def licences_of(text: str) -> list[tuple[str, int, int, int]]:
    """Licence, start, end and number of sentences of each match; matches don't overlap."""
    sentences = licence_sentences(text)
    names = [name for name, _, _ in sentences]
    found, at = [], 0
    while at < len(names):
        fitting = [(len(rule), licence) for licence, rule in RULES if names[at : at + len(rule)] == rule]
        if fitting:
            size, licence = max(fitting)
            found.append((licence, sentences[at][1], sentences[at + size - 1][2], size))
            at += size
        else:
            at += 1
    return found


_OUT = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("n_sentences", pa.int32())])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        out: dict[str, list] = {field.name: [] for field in _OUT}
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts_of(rows), strict=True):
            for row in licences_of(text):
                for name, value in zip(_OUT.names, (doc_id, *row), strict=True):
                    out[name].append(value)
        yield as_batch(_OUT, **out)


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``licence``, ``start``, ``end``, ``n_sentences``.

    Positions count code points of the whole text.  Texts without a notice,
    null texts and empty tables give no rows; every row is scanned on its own;
    extra columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, licence string, start long, end long, n_sentences int"
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return find_licences(read_table(spark, folder, "documents"))
