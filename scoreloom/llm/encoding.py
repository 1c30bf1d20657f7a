"""Encode texts to token ids with a ``tokenizers`` model, caching the result for each distinct word."""

import json
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scoreloom.llm.memo import WordCache

# Byte-level models map printable Latin-1 bytes to themselves, and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: byte for byte in range(256)} | {
    byte: 0x100 + rank for rank, byte in enumerate(_UNPRINTABLE)
}
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_mask(byte_values: bytes) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


_GAP = _build_byte_mask(b" \t\n")
_BREAK = _build_byte_mask(b"\t\n")
_LETTER = _build_byte_mask(string.ascii_letters.encode())
_NON_LETTER = _build_byte_mask(bytes(byte for byte in range(128) if not _LETTER[byte]))
_NON_SPACE = _build_byte_mask(
    bytes(byte for byte in range(0x21, 256) if byte not in _WHITESPACE_LEAD_BYTES)
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE model encodes each pre-tokenizer regex match independently. For these models, texts are
    split at guaranteed match boundaries and the ids of each segment are cached. Other models encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        self._can_cut = (
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
            <= pre_tokenizer.items()
            and config["normalizer"] is None
            and not config["model"].get("dropout")
        )
        self._ids = WordCache(self._encode_piece)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset in that array."""
        data = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = (
            _find_safe_boundaries(data)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        for text, end in zip(texts, text_ends, strict=True):
            if self._holds_added_token(text):
                is_boundary[end - len(text) : end] = False
        # Trailing whitespace must not be treated as preceding the first word of the next text.
        is_boundary[text_ends - 1] = False
        is_boundary[0] = is_boundary[text_ends] = True

        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        segments = segments.dictionary_encode()
        unique_encodings = map(
            self._ids.__getitem__, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        _, offsets, ids = (
            pa.array(list(unique_encodings), pa.large_binary())
            .take(segments.indices)
            .buffers()
        )
        end_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_ends)]
            // 4
        )
        return np.frombuffer(ids, np.uint32, end_offsets[-1]), end_offsets

    def _encode_piece(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if (
            self._can_cut
            and text.removeprefix(" ").isalpha()
            and not self._holds_added_token(segment)
        ):
            ids = [
                token.id
                for token in self._model.tokenize(
                    segment.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _holds_added_token(self, text: bytes) -> bool:
        return any(map(text.__contains__, self._added))


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where a pre-tokenizer regex match ends without looking past the offset.

    These fall after a run of ASCII letters, and before the last whitespace character preceding a word. That character
    stays attached to the word only if it is a space.
    """
    is_whitespace, is_tab_or_newline, is_letter, is_non_letter, is_non_space = (
        np.frombuffer(data.translate(mask), bool)
        for mask in (_GAP, _BREAK, _LETTER, _NON_LETTER, _NON_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & is_non_letter[1:] | is_tab_or_newline[:-1] & is_non_space[1:]
    )
    is_boundary[:-2] |= is_whitespace[:-1] & is_non_space[1:]
    return is_boundary
