"""Tokenizer files for tasks: read once where the job starts, sent to the executors as text,
parsed once per Python worker. The file (a few MB) need not exist on the executors."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_LATIN_WORD = re.compile("[A-Za-zß-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The file's text as a broadcast variable, for `load_tokenizer` in tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    # One task has one core; the library's own threads would compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings that the tokenizer recognises inside texts before splitting them."""
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def stem(word: str) -> str:
    """The word without the ASCII punctuation that follows its last letter, if that is a Latin
    one. Tokenizers that split letters from punctuation encode the marks on their own, so they
    need not be cached with every word."""
    short = word.rstrip(string.punctuation)
    if short != word and short[-1:].isalpha() and short[-1] < "\u0100":
        return short
    return word


class LatinWords:
    """Token ids of words of Latin letters, straight from a byte-level BPE model. Such words
    need no normalising or splitting, which takes the library longer than the merges."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {ord(c): level.pre_tokenize_str(c)[0][0]
                        for c in [" ", *map(chr, range(ord("ß"), 256))]}

    def ids(self, word: str, before: str = "") -> list[int] | None:
        """Ids of `before` (nothing or a space) and the word; None if the word holds anything but
        Latin letters. A tokenizer that lower-cases texts needs A-Z lower-cased here."""
        if not _LATIN_WORD.fullmatch(word):
            return None
        return [t.id for t in self.model.tokenize((before + word).translate(self.spelled))]
