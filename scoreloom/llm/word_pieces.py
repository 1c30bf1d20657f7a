"""Count greedy WordPiece tokens in linear time without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with a count in place of each list of
popped tokens.
"""

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import regex
import sentencepiece
from pyspark.sql import DataFrame

from scoreloom.llm.memo import WordCache
from scoreloom.llm.tasks import map_records
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text, iter_word_chunks

CONTINUATION_MARK, WORD_START_MARK = "##", "\N{LOWER ONE EIGHTH BLOCK}"

# WordPiece pre-tokenization splits on whitespace and treats each punctuation mark and ASCII symbol as a word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")
_WORD_START, _INSIDE_WORD = 0, 1


class Vocabulary(NamedTuple):
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_marked(
        cls, pieces: list[str], prefix: str = CONTINUATION_MARK
    ) -> "Vocabulary":
        """Build a vocabulary from a list in which continuation pieces start with ``prefix``."""
        continuation_pieces = frozenset(
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        )
        return cls(
            frozenset(piece for piece in pieces if not piece.startswith(prefix)),
            continuation_pieces,
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a text file with one piece per line, a WordPiece ``.json`` tokenizer or a SentencePiece ``.model``.

        SentencePiece prefixes word-initial pieces instead. Its single-character pieces may also start a word.
        """
        if path.endswith(".json"):
            model = json.loads(Path(path).read_text("utf-8"))["model"]
            if not model.get("continuing_subword_prefix"):
                raise ValueError(
                    f"The tokenizer at {path} does not mark the pieces that continue a word"
                )
            return cls.of_marked(
                list(model["vocab"]), model["continuing_subword_prefix"]
            )
        if not path.endswith(".model"):
            return cls.of_marked(Path(path).read_text("utf-8").split("\n"))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        regular_ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        continuation_pieces, initial_pieces = cls.of_marked(
            model.id_to_piece(regular_ids), WORD_START_MARK
        )
        return cls(
            initial_pieces
            | {piece for piece in continuation_pieces if len(piece) == 1},
            continuation_pieces,
        )


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links to avoid backtracking.

    When a node has no edge for the next character, greedy matching emits ``pops[node]`` tokens and resumes at
    ``fail[node]``, the node for the remaining suffix.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.initial if piece
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece)
            for piece in vocabulary.continuing
            if piece
        }

        self.fail: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.fail[node], self.pops[node] = _INSIDE_WORD, 1
                    continue
                failure_link = self.fail[parent]
                pop_count = self.pops[parent]
                while (
                    failure_link is not None
                    and character not in self.edges[failure_link]
                ):
                    failure_link, pop_count = (
                        self.fail[failure_link],
                        pop_count + self.pops[failure_link],
                    )
                if failure_link is not None:
                    self.fail[node], self.pops[node] = (
                        self.edges[failure_link][character],
                        pop_count,
                    )

    def count(self, word: str) -> int:
        """Return the word's token count under longest-match-first tokenization, or 0 if it cannot be tokenized."""
        edges = self.edges
        fail = self.fail
        pops = self.pops
        node, n_tokens = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_tokens = fail[node], n_tokens + pops[node]
                if node is None:
                    return 0
            node = edges[node][character]
        while node != _INSIDE_WORD:
            node, n_tokens = fail[node], n_tokens + pops[node]
            if node is None:
                return 0
        return n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, id_col: str = ID, text_col: str = TEXT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row, in one pass without a shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no word length limit, and text is not
    normalized. Null and empty texts have zero counts, duplicate rows are preserved, and empty input returns no rows.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_chunk_cached = WordCache(
            partial(_count_chunk_tokens, _get_automaton(vocabulary_broadcast.value))
        ).__getitem__
        for doc_id, text in rows:
            totals = (0, 0, 0)
            for chunks in iter_word_chunks(text):
                totals = tuple(
                    map(sum, zip(totals, *map(count_chunk_cached, chunks), strict=True))
                )
            yield doc_id, *totals

    corpus = as_bytes(select_id_and_text(docs, id_col, text_col))
    return map_records(
        corpus,
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


@lru_cache(maxsize=1)
def _get_automaton(vocabulary: Vocabulary) -> WordPieceAutomaton:
    """Return the automaton, built once per worker and cached across its tasks."""
    return WordPieceAutomaton(vocabulary)


def _count_chunk_tokens(
    automaton: WordPieceAutomaton, chunk: bytes
) -> tuple[int, int, int]:
    """Count the words, tokens and unknown words in a whitespace-delimited chunk."""
    text = chunk.decode(errors="replace")
    counts = [
        automaton.count(word)
        for word in ((text,) if text.isalnum() else _WORD.findall(text))
    ]
    return len(counts), sum(counts) + counts.count(0), counts.count(0)
