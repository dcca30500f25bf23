"""Tokenizing a corpus while seeing each frequent word only once.

Byte-pair tokenizers never merge across a word's end. Texts are therefore cut into pieces at such
ends, and a worker remembers what it found for the pieces that it has met.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gammatlas.llm.batches import (
    SplitTexts,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    release_unused_memory,
    is_ascii_whitespace,
    counts_to_offsets,
    slice_by_bytes,
)

CACHE_BYTES = 48 << 20

_CHUNK_BYTES = 1 << 20
_SLICE_BYTES = 1 << 20

_ASCII_SPACES = b" \t\n\v\f\r"

# The first two bytes of the white space characters beyond ASCII.
_MULTIBYTE_SPACE_PREFIXES = (0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380)

_SENTENCE_END_PATTERN = r"""[.!?。！？]["')\]»”]*\s*$"""
_PIECES_PER_CALL = 256
_SEPARATOR = " \x01 "
_VALIDATION_TEXT = (
    " It's one,two.  Étés\n\nof 1,234.5 \u00a0x.\r\nУже 世界 e\u0301...'t \t"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in `folder`, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The definition in a JSON file of the `tokenizers` library.

    A tokenizer that treats the pieces of a trial text differently from the whole is refused.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    trial = _VALIDATION_TEXT + "".join(
        f"a  {token} b{token}," for token in encoder.added_tokens
    )
    whole = encoder.tokenizer.encode(trial, add_special_tokens=False).ids
    if encoder.encode(pa.array([trial]), end_id=0).ids[:-1].tolist() != whole:
        raise ValueError(f"the tokenizer in {path} joins text across the ends of words")
    return definition


class PieceCache:
    """Remembers the results of a function of pieces, in about `capacity` bytes."""

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        kind: pa.DataType,
        capacity: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._kind = kind
        self._capacity = capacity
        self._chunks = [pa.schema({"piece": pa.string(), "result": kind}).empty_table()]

    def results_of(self, distinct: pa.Array) -> pa.Array:
        """The result for each piece. A full memo forgets all pieces but these."""
        known = pa.concat_tables(self._chunks)
        asked_at = pc.index_in(known["piece"], value_set=distinct)
        found = known["result"].filter(asked_at.is_valid())
        slots = np.full(len(distinct), -1)
        slots[asked_at.drop_null().to_numpy()] = np.arange(len(found))
        unknown = distinct.filter(slots < 0)
        slots[slots < 0] = len(found) + np.arange(len(unknown))
        computed = self._computed(unknown)
        results = pa.concat_arrays([*found.chunks, computed]).take(slots)
        if known.nbytes + unknown.nbytes + computed.nbytes > self._capacity:
            self._chunks = [pa.table({"piece": distinct, "result": results})]
        else:
            self._remember(pa.table({"piece": unknown, "result": computed}))
        return results

    def _computed(self, pieces: pa.Array) -> pa.Array:
        answers = (
            pa.array(
                self._compute(pieces.slice(first, _PIECES_PER_CALL).to_pylist()),
                self._kind,
            )
            for first in range(0, len(pieces), _PIECES_PER_CALL)
        )
        return pa.concat_arrays([pa.array([], self._kind), *answers])

    def _remember(self, new: pa.Table) -> None:
        """Only a small last chunk is copied, so that the memo is never held twice."""
        if self._chunks[-1].nbytes < _CHUNK_BYTES:
            new = pa.concat_tables([self._chunks.pop(), new]).combine_chunks()
        self._chunks.append(new)


class PieceSplitter:
    """A tokenizer, and the places where a text can be cut without changing its tokens."""

    def __init__(self, definition: str):
        # A task owns one core, so the library must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content for token in added]
        self._opens_word = np.ones((256, 256), bool)
        self._opens_word[
            [*_ASCII_SPACES, *(token.encode()[0] for token in self.added_tokens)]
        ] = 0
        self._opens_word.flat[list(_MULTIBYTE_SPACE_PREFIXES)] = False

    def split(self, texts: pa.Array) -> SplitTexts:
        """Cut before the space that leads a word, and between a letter and a comma or full stop."""
        data, offsets = to_byte_buffer(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_ascii_whitespace(data))
        next_two = np.ndarray(
            len(data), ">u2", np.pad(data, (0, 3)), offset=1, strides=(1,)
        )
        is_cut[spaces] = self._opens_word.take(next_two[spaces])
        stops = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        previous = data[stops - 1] | 0x20
        is_cut[stops] = (previous >= ord("a")) & (previous <= ord("z"))
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        distinct = pieces.dictionary.cast(pa.string())
        return SplitTexts(
            distinct, pieces.indices.to_numpy(), np.searchsorted(cuts, offsets)
        )


class EncodedTexts(NamedTuple):
    """The ragged `ids` of texts, and the places in them at which a sentence or line has ended."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder(PieceSplitter):
    """Gives the ids that the `tokenizers` library gives when it adds no special tokens."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._memo = PieceCache(self._encode_pieces, pa.list_(pa.uint32()))
        (self._separator_ids,) = self._ids_of([_SEPARATOR])

    def encode(
        self, texts: pa.Array, end_id: int, find_sentences: bool = False
    ) -> EncodedTexts:
        """The ids of each text, followed by `end_id`."""
        parts = (
            _assemble_encoded(*each, end_id, find_sentences)
            for each in self._looked_up(texts)
        )
        return _concat_encoded(parts)

    def _looked_up(self, texts: pa.Array) -> Iterator[tuple[SplitTexts, pa.Array]]:
        """Each slice of `texts` in pieces, with the ids of its distinct pieces.

        Arrays with an entry per piece take many times the size of the text, so they are made for a
        slice at a time. A look into the memo reads all of it, so the slices share a single one.
        """
        parts = [
            self.split(texts[part])
            for part in slice_by_bytes(texts, _SLICE_BYTES) or [slice(0)]
        ]
        shared = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
        release_unused_memory()
        known = self._memo.results_of(shared.dictionary)
        release_unused_memory()
        for part, first in zip(
            parts, counts_to_offsets([len(part.distinct) for part in parts])
        ):
            yield part, known.take(shared.indices.slice(first, len(part.distinct)))

    def _encode_pieces(self, pieces: list[str]) -> Sequence:
        """The library spends half its time per text, so pieces go as one text where they can.

        That takes a tokenizer which drops white space, and pieces without the separating word.
        """
        if len(self._separator_ids) == 1:
            ids = np.array(self._ids_of([_SEPARATOR.join([*pieces, ""])])[0], np.uint32)
            ends = np.flatnonzero(ids == self._separator_ids[0])
            if len(ends) == len(pieces):
                return to_list_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
        return self._ids_of(pieces)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _assemble_encoded(
    pieces: SplitTexts, known: pa.Array, end_id: int, find_sentences: bool
) -> EncodedTexts:
    """The texts behind `pieces`, given the `known` ids of each distinct piece."""
    lists = known.take(pieces.indices)
    ids_before = lists.offsets.to_numpy()
    ids = np.insert(lists.flatten().to_numpy(), ids_before[pieces.offsets[1:]], end_id)
    offsets = ids_before[pieces.offsets] + np.arange(len(pieces.offsets))
    firsts = _find_sentence_starts(pieces) if find_sentences else np.empty(0, int)
    end_ids_before = np.searchsorted(pieces.offsets[1:], firsts, "right")
    return EncodedTexts(ids, offsets, ids_before[firsts] + end_ids_before)


def _concat_encoded(parts: Iterator[EncodedTexts]) -> EncodedTexts:
    """The texts of all `parts`, one after the other."""
    ids = []
    offsets = [[0]]
    sentence_ends = []
    first = 0
    for part in parts:
        ids.append(part.ids)
        offsets.append(first + part.offsets[1:])
        sentence_ends.append(first + part.sentence_ends)
        first += len(part.ids)
    offsets = np.concatenate(offsets)
    sentence_ends = np.concatenate(sentence_ends)
    release_unused_memory()
    return EncodedTexts(np.concatenate(ids), offsets, sentence_ends)


def _find_sentence_starts(pieces: SplitTexts) -> np.ndarray:
    """The numbers of the pieces that follow closing punctuation or begin with a line break."""
    closes = np.asarray(
        pc.match_substring_regex(pieces.distinct, _SENTENCE_END_PATTERN)
    )
    opens = np.asarray(pc.starts_with(pieces.distinct, "\n"))
    return np.flatnonzero(closes[pieces.indices[:-1]] | opens[pieces.indices[1:]]) + 1
