"""Numbers of unigram tokens per text, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Over its matches,
dynamic programming keeps for each place only the best score so far and the number of
pieces that reach it. Words start with the space mark and are segmented on their own,
so each distinct word is segmented once and remembered.

Ties follow the tokenizer: of two ways with the same score, the one whose last piece
starts earlier stays. A character that no piece covers costs ten more than the worst
piece and counts as its UTF-8 bytes if the vocabulary has bytes to fall back to, else
unknown characters in a row count as one token.
"""

from __future__ import annotations

from functools import cache
from math import inf, log

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.words import Memory

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def rank_scores(pieces: list[str]) -> list[tuple[str, float]]:
    """Log-probabilities by Zipf's law for pieces in order of frequency."""
    return [(piece, -log(rank + 2)) for rank, piece in enumerate(pieces)]


@cache
def vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces of a SentencePiece file with their scores by rank.

    Only ordinary pieces count, not control tokens or bytes. Single characters come last
    in such files.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return tuple(rank_scores([model.id_to_piece(i) for i in ids]))


class PieceCounter(Memory):
    """Number of tokens of a word with its space mark, remembered while they fit."""

    def __init__(self, pieces, bytes_for_unknown: bool = True):
        super().__init__()
        self.bytes_for_unknown = bytes_for_unknown
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            count = self.segment(word)
        self.keep(word, count)
        return count

    def segment(self, word: str) -> int:
        best, pieces, unknown = [0.0] + [-inf] * len(word), [0] * (len(word) + 1), [False] * (len(word) + 1)
        at, single = 0, False
        ends = self.found.iter(word)
        match = next(ends, None)
        for at in range(1, len(word) + 1):
            single, here = False, []
            while match and match[0] == at - 1:
                here.append(match[1])
                single |= match[1][0] == 1
                match = next(ends, None)
            if not single:
                here.append((1, self.unknown))
            # Longest first: an earlier start wins a tie.
            for length, score in sorted(here, reverse=True):
                if (total := best[at - length] + score) > best[at]:
                    best[at] = total
                    missing = length == 1 and not single
                    if not missing:
                        more = 1
                    elif self.bytes_for_unknown:
                        more = len(word[at - 1].encode("utf-8", "surrogatepass"))
                    else:
                        more = 0 if unknown[at - 1] else 1
                    pieces[at], unknown[at] = pieces[at - length] + more, missing
        return pieces[-1]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, map(SPACE.__add__, (text or "").split())))


@cache
def counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens.

    Words are separated by Unicode white space; a null or empty text has none. Repeated
    rows count each; other columns are ignored.
    """
    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        count = counter(model_file).count
        return pd.DataFrame({"n_words": [len((t or "").split()) for t in texts], "n_tokens": [count(t) for t in texts]},
                            dtype="int64")

    return docs.select("doc_id", counts("text").alias("c")).select("doc_id", "c.*")
