"""Token ids of whole texts with a public byte-level vocabulary, packed as bytes."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Where two white-space characters meet, or a text ends in one, the vocabulary's
#: split rule looks further than one character; such texts are encoded whole.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_WHOLE = rf"{_SPACE}{_SPACE}|{_SPACE}\z"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 letters for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes each distinct word of some texts once and remembers the ids of recent words.

    The vocabulary's split rule always cuts before a space that stands between
    two other characters, so the ids equal those of encoding the whole text at
    once.  Strings of special tokens inside a text are ordinary text, or with
    ``special_tokens`` these tokens.  Ids are little-endian unsigned integers of
    ``dtype``: two bytes if the vocabulary fits, else four.  Once ``limit`` words are known, those that did not occur
    since the last time are forgotten.
    """

    def __init__(self, vocabulary: str, limit: int = 150_000, special_tokens: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.width = np.array([len(x) for x in self.token_bytes()], np.int64)
        self.dtype = np.dtype("<u2" if len(self.width) <= 1 << 16 else "<u4")
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        letters, vocab = byte_letters(), self.tokenizer.get_vocab()
        found = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            found[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        return found

    def encode(self, texts: Sequence[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        column = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, _WHOLE)
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        places, starts = np.frombuffer(ids.buffers()[1], np.int64), split.offsets.to_numpy()
        raw = memoryview(ids.buffers()[2] or b"")
        # A text's first word has no space before it.
        heads = self._lines(pc.if_else(whole, column, pc.list_element(split, 0)).to_pylist()) if len(column) else []
        return [np.array(h, self.dtype).tobytes() + raw[a:b]
                for h, a, b in zip(heads, places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist())]

    def _lines(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known[""] = b""
        known.update((x, older[x]) for x in words if x in older)
        self._learn([x for x in words if x not in known])
        return [known[x] for x in words]

    def _learn(self, words: list[str], in_line: int = 50) -> None:
        """Encode new words in lines; the bytes that the tokens stand for tell where each word ends."""
        if not words:
            return
        lines = self._lines([" " + " ".join(words[i:i + in_line]) for i in range(0, len(words), in_line)])
        ids = np.fromiter(chain.from_iterable(lines), self.dtype)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy() + 1)
        cuts = ((np.searchsorted(np.cumsum(self.width[ids]), ends) + 1) * self.dtype.itemsize).tolist()
        raw = ids.tobytes()
        self.known.update((word, raw[a:b]) for word, a, b in zip(words, chain([0], cuts), cuts))


class Vocabulary:
    """An encoder with the bytes of its tokens, to read ids back."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self.bytes_of = encoder.token_bytes()
        self.widths = np.array([len(x) for x in self.bytes_of], np.int64)
        self.table = pa.array(self.bytes_of, pa.large_binary())

    def decode(self, encoded: Sequence[bytes]) -> list[memoryview]:
        """The bytes that each text's tokens stand for."""
        tokens = self.table.take(pa.array(np.frombuffer(b"".join(encoded), self.encoder.dtype)))
        places, raw = np.frombuffer(tokens.buffers()[1], np.int64), memoryview(tokens.buffers()[2] or b"").cast("B")
        ends = places[np.cumsum([len(x) for x in encoded], dtype=np.int64) // self.encoder.dtype.itemsize].tolist()
        return [raw[x:y] for x, y in zip([0, *ends], ends)]


_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


def shared_encoder(spark: SparkSession, vocabulary_file: str, special_tokens: bool = False) -> Callable[[], TextEncoder]:
    """Read a vocabulary file once, share it with every task, and return how a task gets its encoder.

    A vocabulary has a few megabytes, whatever the size of the corpus.  The
    encoder stays with the task's process, so the words it knows serve later
    tasks too.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        text = f.read()
    key, sent = (hash(text), special_tokens), spark.sparkContext.broadcast(text)

    def get() -> TextEncoder:
        if key not in _ENCODERS:
            _ENCODERS[key] = TextEncoder(sent.value, special_tokens=special_tokens)
        return _ENCODERS[key]

    return get
