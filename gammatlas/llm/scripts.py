"""Unicode script ranges and a tokenizer that splits text into runs of same-script letters."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gammatlas.llm.batches import to_binary_array, to_byte_buffer, counts_to_offsets

# The Unicode blocks of the major scripts, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ID 0 is reserved for non-letters, and ID 1 for letters outside these ranges.
N_SCRIPTS = len(SCRIPT_RANGES) + 2


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Each distinct word has lowercase `letters` (a ragged array) and a `script` ID. Each occurrence
    has a dictionary `index` and a `start` position in its text. `offsets` groups occurrences by text.
    """

    letters: np.ndarray
    letter_offsets: np.ndarray
    script: np.ndarray
    index: np.ndarray
    start: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """Word tokenizer backed by script and lowercase lookup tables for every code point."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._lower.view("U1")
        self._is_letter = np.strings.isalpha(characters)
        self._script = self._is_letter.astype(np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            code_points = [
                cp for first, last in ranges for cp in range(first, last + 1)
            ]
            letters_and_marks = [
                cp for cp in code_points if unicodedata.category(chr(cp))[0] in "LM"
            ]
            self._script[letters_and_marks] = script_id
        for cp in np.flatnonzero(np.strings.isupper(characters)):
            self._lower[cp] = ord(chr(cp).lower()[0])

    def words(self, texts: pa.Array) -> TokenizedWords:
        """Split `texts` into words. Words include their script's combining marks but need a letter."""
        joined = "\n".join(["", *texts.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        script_ids = self._script[code_points]
        run_bounds = np.append(
            np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1, len(code_points)
        )
        is_word = np.logical_or.reduceat(self._is_letter[code_points], run_bounds[:-1])
        encoded = (
            to_binary_array(code_points, run_bounds).filter(is_word).dictionary_encode()
        )
        data, byte_offsets = to_byte_buffer(encoded.dictionary)
        letters = data.view("<u4")
        letter_offsets = byte_offsets // code_points.itemsize
        word_starts = run_bounds[:-1][is_word]
        offsets = np.searchsorted(word_starts, text_starts)
        return TokenizedWords(
            self._lower[letters],
            letter_offsets,
            self._script[letters[letter_offsets[:-1]]],
            encoded.indices.to_numpy(),
            word_starts - np.repeat(text_starts[:-1], np.diff(offsets)),
            offsets,
        )
