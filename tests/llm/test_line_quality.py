"""Line rules: the measures against a plain version, and which lines and documents stay."""

from __future__ import annotations

import random

import pytest

from vetline.llm.line_quality import judge, judged_documents

PROSE = "The river rose in the night and the bridge was closed to all traffic."


def plain_measures(text):
    words = "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 10 or len(repeated) / max(len(words), 1) > 0.2
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            duplicates, len(repeated), failed)


def test_measures_equal_a_plain_version(corpus):
    random.seed(4)
    texts = [None, "", "\n \n", "one", "a b c d", " x \n x \n x", "🙂 " * 12]
    texts += ["".join(random.choices(["a ", "b ", "c ", "d\n", "e|", "f\t"], k=random.randrange(60)))
              for _ in range(200)]
    rows = judged_documents(corpus(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in rows] == [plain_measures(t) for t in texts]
    assert not any(r.kept for r in rows if r.base_failed)
    assert judged_documents(corpus([])).collect() == []


@pytest.mark.parametrize("line", [
    "Home | News | Sport | Weather | Contact",
    "All rights reserved.",
    "BUY NOW!! SAVE MONEY!! CALL TODAY!!",
    "what$$$ about### this&&& text***",
    "Read more",
    PROSE,  # repeats the first line
])
def test_bad_lines_are_removed(line):
    found = judge(f"{PROSE}\n\n{line}\nNobody was hurt, and it opened again on Monday.")
    assert found.removed_lines == 1
    assert found.cleaned == f"{PROSE}\n\nNobody was hurt, and it opened again on Monday."


def test_documents_that_lose_too_much_are_rejected():
    menu = "\n".join(f"Page {i} | Part {i} | Next" for i in range(9))
    assert not judge(f"{PROSE}\n{menu}").kept
    assert judge(f"{PROSE} It stayed shut for a week.\nReleased under the MIT License.").kept


def test_long_prose_that_mentions_a_notice_stays():
    text = f"{PROSE} The court held that the privacy policy was unclear. " + " ".join(
        f"Point {i} was dismissed." for i in range(12))
    assert judge(text).removed_lines == 0


def test_very_long_text():
    found = judge(" ".join(f"word{i}" for i in range(300_000)) + ".")
    assert found.n_words == 300_000 and found.n_repeat_words == 0 and found.kept
