"""Quality rules that clean a text line by line before they judge it.

Each line is tested by three kinds of rules, and a line that fails one is removed:

* punctuation: marks crowd out the words, most words are shouted, or a few words stand there
  without any end mark, as in headings and buttons;
* navigation: separators stand between the words, as in menus and link lists;
* boilerplate: licence, copyright and cookie notices, and lines that repeat an earlier one.

What is left is the cleaned text. A document that loses too much of its text this way is
rejected, and so is one that fails the base rules: too few words, or too many words in runs
that occur again. Texts are judged one by one, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base rules: least number of words, most words in repeated runs in percent, words in a run.
MIN_WORDS = 10
MAX_REPEATED = 20
RUN = 5
#: Least share of the text, counted in characters of words, that must survive the cleaning.
MIN_LEFT = 0.5

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")

#: Shares of a line's words that make it fail.
MAX_MARKED = 0.3
MAX_SHOUTED = 0.7
MAX_SEPARATORS = 0.1
#: A line with fewer words needs an end mark, one with fewer words may be in capitals.
HEADING_WORDS = 4
SHOUTED_WORDS = 3

#: Several marks in a row.
_MARKED = re.compile(r"[!?*#$%&~=_^<>{}\\]{2}")
_SEPARATORS = frozenset("| / \\ > » › · • :: - – — * ← →".split())
_END_MARKS = frozenset(".!?…:;。！？\"'»”’)")
#: Phrases of notices, which longer lines may mention in passing.
_NOTICES = (
    "all rights reserved", "copyright (c)", "copyright ©", "licensed under the",
    "released under the", "distributed under the", "general public license", "creative commons",
    "terms of use", "terms of service", "terms and conditions", "privacy policy", "use of cookies",
    "uses cookies", "accept cookies", "alle rechte vorbehalten", "tous droits réservés",
    "todos los derechos reservados",
)
NOTICE_WORDS = 40


def line_fault(line: str, words: list[str]) -> str | None:
    """The kind of rule that a line of at least one word fails, if any."""
    n = len(words)
    if n > 1 and not _SEPARATORS.isdisjoint(words):
        if sum(w in _SEPARATORS for w in words) > MAX_SEPARATORS * n:
            return "navigation"
    if n <= NOTICE_WORDS and any(map(line.lower().__contains__, _NOTICES)):
        return "boilerplate"
    if _MARKED.search(line) and sum(1 for w in words if _MARKED.search(w)) > MAX_MARKED * n:
        return "punctuation"
    if n >= SHOUTED_WORDS and sum(map(str.isupper, words)) > MAX_SHOUTED * n:
        return "punctuation"
    if n < HEADING_WORDS and words[-1][-1] not in _END_MARKS:
        return "punctuation"
    return None


def repeated_words(words: list[str], run: int = RUN) -> int:
    """Words that lie in a run of `run` words which occurs more than once in the text."""
    runs = list(zip(*(words[i:] for i in range(run))))
    if len(set(runs)) == len(runs):
        return 0
    found, covered, end = Counter(runs), 0, 0
    for start, words_here in enumerate(runs):
        if found[words_here] > 1:
            covered += start + run - max(start, end)
            end = start + run
    return covered


@dataclass
class Judged:
    """Measures of a text, its cleaned form and the verdicts."""
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    left_chars: int
    removed_lines: int
    kept: bool
    cleaned: str


def judge(text: str, min_left: float = MIN_LEFT) -> Judged:
    """Cleans a text line by line and judges it."""
    words, left, kept_lines = [], 0, []
    seen: set[str] = set()
    dup_lines = removed = 0
    for line in text.split("\n"):
        found = _WORD.findall(line)
        if not found:
            kept_lines.append(line)
            continue
        words += found
        if repeated := line in seen:
            dup_lines += 1
        seen.add(line)
        if repeated or line_fault(line, found):
            removed += 1
        else:
            kept_lines.append(line)
            left += sum(map(len, found))
    chars, repeats = sum(map(len, words)), repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED * len(words)
    return Judged(len(words), chars, len(_SYMBOL.findall(text)), dup_lines, repeats, base_failed,
                  left, removed, not base_failed and left >= min_left * chars,
                  "\n".join(kept_lines))


_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "left_chars": "long",
             "removed_lines": "long", "kept": "boolean", "cleaned": "string"}


def judged_documents(documents: DataFrame, min_left: float = MIN_LEFT) -> DataFrame:
    """(doc_id, measures, verdicts and cleaned text), one row per document; see `Judged`.

    Words are separated by ASCII white space, lines by line feeds. A null or empty text has no
    words, fails the base rules and is cleaned to an empty text. Repeated rows each get a row,
    and an empty table gives an empty result.
    """
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t.as_py(), min_left) for t in batch["text"]]
            columns = [pa.array([getattr(r, c) for r in rows], kinds[k]) for c, k in _MEASURES.items()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *_MEASURES])

    schema = ", ".join(f"{c} {k}" for c, k in {"doc_id": "long", **_MEASURES}.items())
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        judged, schema)
