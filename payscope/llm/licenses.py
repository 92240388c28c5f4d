"""Licence notices in text: phrases found with an Aho-Corasick automaton, licence expressions parsed and judged.

A text is read as words (letters, digits and everything beyond ASCII), so a
notice is found whatever punctuation and line breaks lie between its words.
What follows an identifier tag is an expression such as ``(MIT OR
GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import batch, known_id, original_id, whole_text

#: Phrases that are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, with their labels.
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
#: How freely a text under a licence may be used, 0 to 1, by the start of the licence's name.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "apache": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "cc-by-sa": 0.5, "lgpl": 0.4, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
#: Of a text without a notice, and of a licence that isn't listed.
UNKNOWN = 0.5
#: An exception lifts part of a licence's conditions.
EXCEPTION = 0.2

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
#: What follows the words of a tag.
_EXPRESSION = re.compile(rb"[ \t]*:([^\r\n]*)")
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(licence: str) -> float:
    names = [name for name in FREEDOM if licence == name or licence.startswith(name + "-")]
    return FREEDOM[max(names, key=len)] if names else UNKNOWN


def parse_expression(text: str) -> tuple[list[str], float] | None:
    """Licences named by an expression and how freely it lets the text be used; None without a licence.

    The expression is read by the shunting-yard method: ``with`` binds closest,
    then ``and`` (the stricter side holds), then ``or`` (the freer side may be
    chosen).  Reading ends where the text stops being an expression, and what
    was complete by then counts; brackets may be left open.
    """
    values: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right)}.get(operator, min(1.0, left + right)))

    operand_next = True
    for symbol in _SYMBOL.findall(text):
        word = symbol.lower()
        if word == "(" and operand_next:
            operators.append(word)
        elif word == ")" and not operand_next:
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif word in _BINDS and not operand_next:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word not in _BINDS and word not in "()" and operand_next:
            if operators and operators[-1] == "with":
                values.append(EXCEPTION)
            else:
                names.append(word)
                values.append(freedom(word))
            operand_next = False
        else:
            break
    if operand_next and operators and operators[-1] != "(":
        operators.pop()  # an operator that nothing follows
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (names, values[0]) if values else None


def automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """Finds each phrase between spaces."""
    found = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


_FOUND = pa.schema(
    [("id", pa.int64()), ("words", pa.int64()), ("places", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = automaton({**BASE_PHRASES, **NOTICES, TAG: ""})
    for rows in batches:
        out = []
        for text in rows.column(1).to_pylist():
            data = text.encode()
            spaced = data.translate(_WORDS)
            words = spaced.split()
            plain = f" {b' '.join(words).decode()} "
            places, base, labels, scores, tags = [], set(), set(), [], []
            at, seen = 0, 0
            for end, (phrase, label) in search.iter(plain):
                if phrase != TAG:
                    labels.add(label)
                    scores.append(freedom(label))
                if phrase in BASE_PHRASES or phrase == TAG:
                    # Matches come by their ends, so a start may lie before the last one's.
                    start = end - len(phrase) - 1
                    seen += plain.count(" ", at, start) - plain.count(" ", start, at)
                    at = start
                    if phrase == TAG:
                        tags.append(seen + TAG.count(" "))
                    else:
                        places.append(seen)
                        base.add(label)
            ends = [word.end() for word in _WORD.finditer(spaced)] if tags else []
            for expression in filter(None, (_EXPRESSION.match(data, ends[last]) for last in tags)):
                if parsed := parse_expression(expression[1].decode()):
                    labels.update(parsed[0])
                    scores.append(parsed[1])
            out.append((len(words), sorted(places), sorted(base), sorted(labels), min(scores, default=UNKNOWN)))
        yield batch(_FOUND, [rows.column(0), *(zip(*out) if out else [[]] * 5)])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``words``, ``places`` (of base phrases, in words from 0), ``base_labels``, ``labels``, ``score``.

    The score is how freely the text may be used by the strictest of its
    notices: 1 freely, 0 not at all, 0.5 where none is found.  A null text is
    an empty one.
    """
    found = docs.select(known_id(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(
        _scan, "id long, words long, places array<long>, base_labels array<string>, labels array<string>, score double"
    )
    return found.withColumn("id", original_id("id"))
