"""Token ids of whole texts, encoding each distinct word once per worker.

Tokenizers cost far more per word than a dictionary lookup, and words repeat. Byte-level
tokenizers first split a text by kinds of characters, and no token reaches over the end of a run
of letters and digits, or over the start of a space-led one. So the ids of a text are those of
its words and of what stands between them, in order. Where Unicode normalisation could join
characters over such an end, or lower-casing adds one, and for tokenizers of another kind, whole
texts are encoded.

Strings of special tokens inside a text can be ordinary text or become those tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: A word with the space before it, or other characters up to the next such word.
PIECE = re.compile(r" ?[^\W_]+|(?:(?! [^\W_])[\W_])+[^\W_]*")
#: The one letter whose lower case is more than letters: an i and a combining dot.
DOTTED_I = "\u0130"
#: Memory for the distinct pieces that a worker remembers; when it is full they are forgotten together.
REMEMBERED_BYTES = 128 << 20
#: Memory of a remembered piece beyond its characters and ids, with the table's share.
ENTRY_BYTES = 130
#: Texts of more characters than this are split piece by piece instead of into one list.
LONG = 1 << 20


def _splits_by_kind(config: dict) -> bool:
    found = json.dumps(config.get("pre_tokenizer"))
    return '"ByteLevel"' in found and '"add_prefix_space": true' not in found


def _ignores_case(config: dict) -> bool:
    """Whether texts are lower-cased first, with nothing before it that looks at letters' case."""
    found = config.get("normalizer") or {}
    steps = found.get("normalizers", [found])
    return any(s.get("type") == "Lowercase" for s in steps) and all(
        s["type"] in ("NFC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} for s in steps)


class WordIds(dict):
    """Ids of each distinct piece as bytes, encoded when it is first asked for."""

    def __init__(self, ids: Callable[[str], bytes]):
        super().__init__()
        self.ids = ids
        self.used = 0

    def __missing__(self, piece: str) -> bytes:
        found = self.ids(piece)
        size = ENTRY_BYTES + len(piece) + len(found)
        if self.used + size > REMEMBERED_BYTES:
            self.clear()
            self.used = 0
        self.used += size
        self[piece] = found
        return found


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; ids come as little-endian 32-bit bytes.

    With ``special_as_text``, a text never has the id of a special token, such as a separator.
    """

    def __init__(self, path: str, special_as_text: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [] if special_as_text else [token.content.lower() for token in added]
        config = json.loads(self.tokenizer.to_str())
        self.by_word, self.ignores_case = _splits_by_kind(config), _ignores_case(config)
        self.known = WordIds(self._ids)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _has_special(self, text: str) -> bool:
        if not self.special:
            return False
        lowered = text.lower()
        return any(token in lowered for token in self.special)

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if not self.by_word or DOTTED_I in text or not is_normalized("NFC", text) or self._has_special(text):
            return self._ids(text)
        if self.ignores_case and text.isascii():
            text = text.lower()  # a word is then encoded once for all its spellings
        pieces = (m[0] for m in PIECE.finditer(text)) if len(text) > LONG else PIECE.findall(text)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = True) -> TextEncoder:
    """The worker's encoder for ``path``, kept between tasks.

    Spark already runs a task per core, so the tokenizer's own threads would only add overhead.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, special_as_text)
