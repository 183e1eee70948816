"""Encoding batches of text with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

Texts are cut only where the tokenizer cannot join the two sides, equal pieces are encoded once, and the library is
called on batches of equal bytes. The ids are those that it gives for the whole text, without added special tokens.
Which cuts are safe is established by encoding a probe text both ways; a tokenizer that fails gets texts uncut.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmill.llm.arrays import (
    binary_array,
    byte_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    text_bytes,
)
from panelmill.llm.text import WHITE_SPACE

# Equal pieces are recognised within a batch of this size.
MAX_BATCH_BYTES = 40 * 2**20
# The libraries need about a hundred times the memory of the text that they are given.
ENCODE_CALL_BYTES = 2**17
SEGMENT_BYTES = 2**14

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = (
    f"It's one of the 1234 CamelCase words in New York,  e.g. naïve \tcafés!\r\n\n{_LATIN_LETTERS} ΟΔΟΣ 日本語 \x0b\x0c"
    + " ".join(f"end{sign} mid{sign}{sign}dle" for sign in string.punctuation)
)

# Cuts texts into pieces; also returns how many pieces each text has.
TextSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file, read where the job starts and sent along with it."""

    suffix: str
    content: bytes

    @staticmethod
    def read(path: str) -> "TokenizerFile":
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json file nor a sentencepiece .model file"
            )
        return TokenizerFile(file.suffix, file.read_bytes())


@dataclass(frozen=True)
class EncodedTexts:
    """Texts as runs of ``pieces``, which index the runs of ``piece_ids``."""

    pieces: np.ndarray
    text_offsets: np.ndarray
    piece_ids: np.ndarray
    piece_starts: np.ndarray
    piece_lengths: np.ndarray

    def lengths(self) -> np.ndarray:
        return run_sums(self.piece_lengths.take(self.pieces), self.text_offsets)

    def ids(self) -> np.ndarray:
        """The ids of all the texts, end to end."""
        return self.piece_ids.take(
            concat_ranges(
                self.piece_starts.take(self.pieces),
                self.piece_lengths.take(self.pieces),
            )
        )


class Encoder:
    """A loaded tokenizer, with the finest way of cutting texts that leaves its ids unchanged."""

    def __init__(self, file: TokenizerFile, segment_bytes: int = SEGMENT_BYTES) -> None:
        self._letters: dict[int, str] = {}
        if file.suffix == ".model":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self.n_ids = processor.vocab_size()
            self._call = lambda texts: processor.encode(texts, num_threads=1)
            self._choose_segments(segment_bytes, _PROBE_TEXT)
        else:
            import tokenizers

            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            self.n_ids = tokenizer.get_vocab_size()
            self._call = lambda texts: [
                one.ids
                for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            added = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            probe = " x".join([_PROBE_TEXT, *added])
            if not self._choose_words("".join(added), probe):
                self._choose_segments(segment_bytes, probe)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, EncodedTexts]]:
        """Consecutive slices of ``texts``, which has no nulls, each with its encoding."""
        chunks = list(byte_chunks(texts))
        return zip(chunks, self.encode_chunks(texts[rows] for rows in chunks))

    def encode_chunks(self, batch: Iterable[pa.Array]) -> Iterator[EncodedTexts]:
        """The encoding of each small chunk of texts in a ``batch``."""
        # Equal pieces are found within each chunk first, so the batch is never held in pieces.
        chunks, distinct = [], []
        for pieces, counts in map(self._cut, batch):
            own = pieces.dictionary_encode()
            chunks.append(
                (
                    own.indices.to_numpy().astype(
                        np.min_scalar_type(len(own.dictionary))
                    ),
                    counts,
                )
            )
            distinct.append(own.dictionary)
        shared = (
            pa.chunked_array(distinct, pa.binary()).dictionary_encode().combine_chunks()
        )
        numbers = np.split(
            shared.indices.to_numpy(),
            np.cumsum(list(map(len, distinct)), dtype=np.int64),
        )
        distinct.clear()
        pa.default_memory_pool().release_unused()
        vocabulary = self._encode_distinct(shared.dictionary.cast(pa.string()))
        for (pieces, counts), renumbered in zip(chunks, numbers):
            yield EncodedTexts(
                renumbered.take(pieces), lengths_to_offsets(counts), *vocabulary
            )

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, and each one's start and length among them."""
        is_word = pc.and_(
            pc.match_substring_regex(pieces, f"^[{_LATIN_LETTERS}]+$"),
            bool(self._letters),
        )
        ids, (starts, lengths) = [np.zeros(0, np.uint32)], np.zeros(
            (2, len(pieces)), np.int32
        )
        for chosen, encode in (
            (is_word, self._encode_words),
            (pc.invert(is_word), self._encode_texts),
        ):
            places = np.flatnonzero(chosen.to_numpy(zero_copy_only=False))
            texts = pieces.filter(chosen)
            for rows in byte_chunks(texts, ENCODE_CALL_BYTES):
                found, counts = encode(texts[rows].to_pylist())
                starts[places[rows]], lengths[places[rows]] = (
                    sum(map(len, ids)) + lengths_to_offsets(counts)[:-1],
                    counts,
                )
                ids.append(np.fromiter(found, np.uint32))
        return np.concatenate(ids), starts, lengths

    def _encode_texts(self, texts: list[str]) -> tuple[Iterable[int], list[int]]:
        encoded = self._call(texts)
        return chain.from_iterable(encoded), list(map(len, encoded))

    def _encode_words(self, words: list[str]) -> tuple[Iterable[int], list[int]]:
        """A run of Latin letters is one word, so it can go straight to the model, which is four times as fast."""
        ids, counts, id_of = [], [], attrgetter("id")
        for tokens in map(
            self._tokenizer.model.tokenize,
            " ".join(words).translate(self._letters).split(" "),
        ):
            ids.extend(map(id_of, tokens))
            counts.append(len(tokens))
        return ids, counts

    def _reproduces(self, probe: str) -> bool:
        [(_, encoded)] = self.encode(pa.array([probe]))
        return encoded.ids().tolist() == self._call([probe])[0]

    def _choose_words(self, added_tokens: str, probe: str) -> bool:
        """Cut at every word if the tokenizer marks word ends instead of keeping white space."""
        tokenizer = self._tokenizer
        marks_word_ends = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (marks_word_ends and tokenizer.normalizer and tokenizer.pre_tokenizer):
            return False
        for letter in _LATIN_LETTERS:
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._letters[ord(letter)] = "".join(part for part, _ in parts)
        self._cut = _make_word_splitter(
            "".join(set(string.punctuation) - set(added_tokens))
        )
        if not self._reproduces(probe):
            self._letters = {}
        return bool(self._letters)

    def _choose_segments(self, segment_bytes: int, probe: str) -> None:
        """Cut long texts at spaces, which are kept for some tokenizers and put back by others themselves."""
        for keep_space in (True, False):
            self._cut = _make_segment_splitter(1, keep_space)
            if self._reproduces(probe):
                self._cut = _make_segment_splitter(segment_bytes, keep_space)
                return
        self._cut = lambda texts: (
            texts.cast(pa.binary()),
            np.ones(len(texts), np.int64),
        )


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(128)) + bytes(128)
    return np.frombuffer(data.tobytes().translate(table), bool)


def _make_word_splitter(punctuation: str) -> TextSplitter:
    """Drop white space, and cut there and between a letter and ``punctuation``."""

    def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = text_bytes(texts)
        kept = ~_is_one_of(data, WHITE_SPACE)
        word_ends = _is_one_of(data[:-1], string.ascii_letters) & _is_one_of(
            data[1:], punctuation
        )
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = kept[:-1] & kept[1:] & ~word_ends
        continues[offsets] = False
        starts = np.flatnonzero(kept ^ continues[:-1])
        lasts = np.flatnonzero(kept ^ continues[1:])
        packed = np.frombuffer(
            data.tobytes().translate(None, WHITE_SPACE.encode()), np.uint8
        )
        return binary_array(packed, lengths_to_offsets(lasts + 1 - starts)), np.diff(
            np.searchsorted(starts, offsets)
        )

    return cut


def _make_segment_splitter(segment_bytes: int, keep_space: bool) -> TextSplitter:
    """Cut about every ``segment_bytes``, at a single space between two ASCII letters or digits of one text."""

    def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = text_bytes(texts)
        plain = _is_one_of(data, string.ascii_letters + string.digits)
        safe = np.flatnonzero(plain[:-2] & (data[1:-1] == ord(" ")) & plain[2:]) + 1
        safe = safe[~np.isin(safe, [offsets, offsets - 1])]
        cuts = safe[np.diff(safe // segment_bytes, prepend=0) > 0]
        bounds = np.sort(np.concatenate((offsets, cuts)))
        if not keep_space:
            data = np.delete(data, cuts)
            bounds = bounds - np.searchsorted(cuts, bounds)
        return binary_array(data, bounds), np.diff(np.searchsorted(cuts, offsets)) + 1

    return cut
