"""Chat template for delimiting, escaping, tokenising and parsing conversation turns.

    [SYS]be brief[/SYS][INST]a question[/INST]<s>an answer</s>[ROLE]tool[TEXT]its output[/ROLE]

Message text is escaped by doubling backslashes and inserting one after the first character of each control string.
This prevents text from injecting a turn, and removing the escape backslashes restores the original.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

from tiktoken import Encoding

from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

ASSISTANT = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    _ROLE,
    _TEXT,
    _END_ROLE,
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}

# The pre-tokenisation regex used to train GPT-2-style byte-level BPE vocabularies.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken run, so long runs are tokenised in fixed-size chunks.
_LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{1000,}|(?<!\s)\s{1000,}")
_RUN_CHUNK_SIZE = 1_000


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(conversation: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in a formatted conversation."""
    parts = _CONTROL_PATTERN.split(conversation)
    role = None
    for delimiter, text in zip(parts[1::2], parts[2::2]):
        if delimiter == _ROLE:
            role = unescape(text)
        elif delimiter == _TEXT or delimiter in _ROLE_BY_DELIMITER:
            yield _ROLE_BY_DELIMITER.get(delimiter, role), unescape(text)


def read_ranks(path: str | Path | None) -> dict[bytes, int]:
    """Load byte-level BPE ranks from a .tiktoken file, or use one token per byte if `path` is None."""
    if path is None:
        return {bytes([byte]): byte for byte in range(256)}
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class ChatTokenizer:
    """A lossless byte-level BPE tokeniser with a special token for each control string."""

    def __init__(self, ranks: dict[bytes, int]):
        self.control_ids = {
            delimiter: token_id
            for token_id, delimiter in enumerate(
                CONTROL_STRINGS, max(ranks.values()) + 1
            )
        }
        self.encoding = Encoding(
            "chat",
            pat_str=_PRETOKENISE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.control_ids,
        )

    def _encode(self, text: str) -> list[int]:
        text = escape(text)
        offsets = [
            0,
            *(
                offset
                for run in _LONG_RUN_PATTERN.finditer(text)
                for offset in range(*run.span(), _RUN_CHUNK_SIZE)
            ),
            len(text),
        ]
        return [
            token
            for start, end in zip(offsets, offsets[1:])
            for token in self.encoding.encode_ordinary(text[start:end])
        ]

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and loss mask, which is True only for assistant content tokens."""
        control_ids = self.control_ids
        if role in ROLE_DELIMITERS:
            prefix_ids = [control_ids[ROLE_DELIMITERS[role][0]]]
            suffix_id = control_ids[ROLE_DELIMITERS[role][1]]
        else:
            prefix_ids = [control_ids[_ROLE], *self._encode(role), control_ids[_TEXT]]
            suffix_id = control_ids[_END_ROLE]
        content_ids = self._encode(text)
        return [*prefix_ids, *content_ids, suffix_id], [False] * len(prefix_ids) + [
            role == ASSISTANT
        ] * len(content_ids) + [False]

    def decode(self, tokens: list[int]) -> str:
        return self.encoding.decode(tokens)
