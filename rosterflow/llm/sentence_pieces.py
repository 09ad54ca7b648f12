"""Encoding with a SentencePiece model that keeps the place of every piece in the source text.

The model's compiled character map is read into replacements. Normalising a text takes
the longest of them at every place and notes which source byte each normalised byte comes
from. The pieces of the normalised text then have places in the source, also where the
normaliser changed, dropped or added characters.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rosterflow.llm.words import Memory

SPACE = "▁"
#: Spaces and what follows them up to the next space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
ENCODED = "ids array<int>, starts array<int>, ends array<int>"


def compiled_replacements(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: a double-array trie of UTF-8 keys whose
    values are offsets into the NUL-ended strings after it."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, strings = np.frombuffer(compiled[4:4 + size], dtype="<u4"), compiled[4 + size:]
    labels, found = np.arange(1, 256, dtype=np.uint32), {}

    def children_of(at: int) -> int:
        unit = int(units[at])
        return at ^ (unit >> 10 << ((unit & 1 << 9) >> 6))

    open_keys = [(children_of(0), b"")]
    while open_keys:
        base, key = open_keys.pop()
        places = base ^ labels
        inside = places < len(units)
        for label in labels[inside][units[places[inside]] & np.uint32(0x800000FF) == labels[inside]].tolist():
            child, longer = children_of(base ^ label), key + bytes([label])
            if units[base ^ label] >> 8 & 1:
                start = int(units[child]) & 0x7FFFFFFF
                found[longer.decode()] = strings[start:strings.index(b"\0", start)].decode()
            open_keys.append((child, longer))
    return found


def utf8_lengths(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)


class Normaliser:
    """The normaliser of a model, with the source of every normalised byte."""

    def __init__(self, spec, space_after: bool = False):
        self.replacements = compiled_replacements(spec.precompiled_charsmap)
        self.prefix, self.trim, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.space_after = space_after
        lengths = {}
        for key in self.replacements:
            lengths.setdefault(key[0], set()).add(len(key))
        self.lengths = {first: sorted(sizes, reverse=True) for first, sizes in lengths.items()}

    def replaced(self, text: str) -> tuple[list[str], np.ndarray]:
        """The text in parts, each the longest replacement at its place or one character, with their source bytes."""
        widths = utf8_lengths(text)
        if not self.replacements:
            return list(text), widths
        parts, sizes, at = [], [], 0
        while at < len(text):
            size = next((n for n in self.lengths.get(text[at], ()) if text[at:at + n] in self.replacements), 0)
            parts.append(self.replacements[text[at:at + size]] if size else text[at])
            sizes.append(size or 1)
            at += size or 1
        ends = np.cumsum(sizes, dtype=np.int64)
        return parts, np.diff(np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], ends])]) if parts else widths

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source byte of each of its bytes, then where the source ends.

        A text of which nothing is left is empty, without the space that others start with.
        """
        mark = SPACE if self.escape else " "
        if not (self.replacements or self.trim or self.space_after):
            if not text:
                return "", np.zeros(1, dtype=np.int64)
            widths = utf8_lengths(text)
            plain = text.replace(" ", mark)
            sources = np.repeat(np.cumsum(widths) - widths, utf8_lengths(plain))
            head = [0] * len(mark.encode()) if self.prefix else []
            return mark * self.prefix + plain, np.concatenate([head, sources, [widths.sum()]]).astype(np.int64)
        parts, widths = self.replaced(text)
        ends = np.cumsum(widths)
        starts, out, first, last = (ends - widths).tolist(), [], 0, len(parts)
        if self.trim:
            while first < last and not parts[first].strip(" "):
                first += 1
            while first < last and not parts[last - 1].strip(" "):
                last -= 1
        if first == last:
            return "", np.full(1, starts[first] if first < len(starts) else sum(widths), dtype=np.int64)
        spaced = self.trim
        for part, start in zip(parts[first:last], starts[first:last]):
            part = part.lstrip(" ") if spaced else part
            if part:
                out.append((part.replace(" ", mark), start))
                spaced = self.trim and part.endswith(" ")
        end = int(ends[last - 1])
        while self.trim and out and out[-1][0].endswith(mark):
            part, start = out.pop()
            if part.rstrip(mark):
                out.append((part.rstrip(mark), start))
            else:
                end = start
        if self.prefix:
            out = [*out, (mark, end)] if self.space_after else [(mark, starts[first]), *out]
        sizes = [len(part.encode("utf-8", "surrogatepass")) for part, _ in out]
        return "".join(part for part, _ in out), np.append(np.repeat([start for _, start in out], sizes), end).astype(np.int64)


class Encoded(NamedTuple):
    """Token ids of a text, and the source bytes from ``starts`` to before ``ends`` of each."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """A SentencePiece model that encodes with source places, and decodes."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = ModelProto.FromString(file.read())
        self.processor = SentencePieceProcessor(model_file=model_file)
        self.normalise = Normaliser(model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix)
        # No merge crosses the start of a word if pieces hold spaces at their start only.
        pieces = {p.piece for p in model.pieces}
        self.by_word = (model.trainer_spec.model_type == model.trainer_spec.BPE and SPACE in pieces
                        and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))
        # The same vocabulary for text that is already normalised.
        spec = model.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.memory = Memory()

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Per word the ids of its pieces and their lengths in bytes, as 32-bit numbers in pairs."""
        out = {}
        for word, pieces in zip(words, self.segmenter.encode(words, out_type=str, num_threads=1)):
            ids = self.segmenter.piece_to_id(pieces)
            sizes = [1 if self.segmenter.is_byte(i) else len(p.encode("utf-8", "surrogatepass")) for i, p in zip(ids, pieces)]
            out[word] = np.array([ids, sizes], dtype="<u4").T.tobytes()
        return out

    def encode(self, text: str, begin: bool = False, end: bool = False) -> Encoded:
        """Pieces of the text; the begin and end ids, if asked for, take no source bytes."""
        plain, sources = self.normalise(text)
        words = WORD.findall(plain) if self.by_word else [plain] if plain else []
        pairs = np.frombuffer(self.memory.joined(words, self.learn), dtype="<u4").reshape(-1, 2)
        stops = np.concatenate([[0], np.cumsum(pairs[:, 1], dtype=np.int64)])
        places = sources[stops]
        ids, starts, ends = pairs[:, 0], places[:-1], places[1:]
        if begin:
            ids, starts, ends = np.append(self.processor.bos_id(), ids), np.append(0, starts), np.append(0, ends)
        if end:
            ids, starts, ends = np.append(ids, self.processor.eos_id()), np.append(starts, sources[-1]), np.append(ends, sources[-1])
        return Encoded(ids.astype("<u4"), starts, ends)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@cache
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encoded(model_file: str, begin: bool = True, end: bool = True):
    """UDF: token ids of a text with the source bytes of each; a null text counts as empty."""
    @F.pandas_udf(ENCODED)
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder = piece_encoder(model_file)
        return pd.DataFrame([encoder.encode(text or "", begin, end) for text in texts], columns=Encoded._fields)
    return encode


def decoded(model_file: str):
    """UDF: the text that token ids stand for."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        decoder = piece_encoder(model_file)
        return pd.Series([decoder.decode(np.asarray(one)) for one in ids], dtype=object)
    return decode


def encode_texts(docs: DataFrame, model_file: str, begin: bool = True, end: bool = True) -> DataFrame:
    """Add ``pieces`` to the documents: ids, and starts and ends in bytes of the UTF-8 source.

    A null or empty text has only the begin and end ids, if asked for. Repeated rows are
    encoded alike, and an empty table stays empty. Other columns are kept as they are.
    """
    return docs.withColumn("pieces", encoded(model_file, begin, end)("text"))


def round_trips(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: n_tokens with begin and end, ids_sha256 over the ids as little-endian
    32-bit numbers, decoded_sha256 over the decoded text, and covered_bytes, the source bytes in pieces."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
    def digests(pieces: pd.DataFrame) -> pd.DataFrame:
        decode, sha = piece_encoder(model_file).decode, lambda raw: hashlib.sha256(raw).hexdigest()
        return pd.DataFrame([(len(ids), sha(ids.astype("<u4").tobytes()), sha(decode(ids).encode("utf-8", "surrogatepass")), int((ends - starts).sum()))
                             for ids, starts, ends in zip(pieces["ids"], pieces["starts"], pieces["ends"])],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])
    return docs.select("doc_id", digests(encoded(model_file)("text")).alias("d")).select("doc_id", "d.*")
