"""Count word-piece tokens of texts without building the pieces.

Each word is split greedily into the longest vocabulary pieces. An automaton over the
vocabulary trie does this in one pass: when no piece goes on with the next character,
a failure link leads to the rest of the word, and a precomputed number says how many
tokens were completed on the way.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mark that begins each word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task remembers; beyond this it starts afresh.
REMEMBERED_WORDS = 300_000


def load_pieces(path: str | None = None) -> list[str]:
    """Pieces of a SentencePiece model file, without control and byte symbols.

    ``path`` defaults to the 32k model in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter(dict):
    """Token count of a word; behaves as a dictionary that fills itself.

    A character that no piece covers costs one token per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        cost: dict[int, int] = {}
        pieces = set(pieces)
        for piece in pieces:
            cost[self._node(piece)] = 1
        for character in {c for piece in pieces for c in piece} - pieces:
            cost[self._node(character)] = len(character.encode())
        self._link(cost)

    def _node(self, piece: str) -> int:
        node = 0
        for character in piece:
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _link(self, cost: dict[int, int]) -> None:
        """Failure link and popped tokens of each node, in order of depth."""
        self.link, self.popped = [0] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for character, node in self.children[parent].items():
                    deeper.append(node)
                    if node in cost:
                        self.popped[node] = cost[node]
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while character not in self.children[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[node], self.popped[node] = self.children[at][character], count
            level = deeper

    def __missing__(self, word: str) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = count = 0
        for character in WORD_START + word:
            while character not in children[node]:
                if not node:
                    count += len(character.encode())
                    break
                count += popped[node]
                node = link[node]
            else:
                node = children[node][character]
        while node:
            count += popped[node]
            node = link[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


def count_tokens(documents: DataFrame, text: str = "text", pieces: list[str] | None = None, vocabulary_path: str | None = None) -> DataFrame:
    """The documents with ``n_words`` (runs between white space) and ``n_tokens``.

    NULL and empty texts count zero. Existing columns of these names are replaced;
    all others stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces or load_pieces(vocabulary_path))

    @F.pandas_udf("struct<n_words: long, n_tokens: long>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            words = (t.split() if t else [] for t in texts)
            yield pd.DataFrame([(len(w), sum(map(counter.__getitem__, w))) for w in words], columns=["n_words", "n_tokens"], dtype="int64")

    counted = documents.withColumn("n_tokens", counts(F.col(text)))
    return counted.withColumn("n_words", F.col("n_tokens.n_words")).withColumn("n_tokens", F.col("n_tokens.n_tokens"))
