"""Byte-level BPE vocabulary loading and pre-tokenization, which splits text into pieces that merges never cross."""

import base64
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The pre-tokenization regex for these vocabularies, and the characters that its \s matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACE = r"\t-\r \x85\xa0  -     　"

# A chunk is a word plus its leading whitespace. The regex splits a chunk the same way regardless of context, so
# results can be cached per chunk.
CHUNK_PATTERN = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
LEADING_SPACE_PATTERN = re.compile(f"[{_SPACE}]*")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


def make_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits a chunk into pieces, using the same Unicode tables as the tokenizer libraries."""
    regex_split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def pretokenize(chunk: str) -> list[str]:
        # Fast path: most chunks are letters with optional trailing punctuation and can skip the regex.
        word = chunk.rstrip(string.punctuation)
        if word.removeprefix(" ").isalpha():
            return [chunk] if word == chunk else [word, chunk[len(word) :]]
        return [piece for piece, _ in regex_split(chunk)]

    return pretokenize
