"""Count the tokens of texts under a unigram vocabulary, sharing work between words with equal beginnings.

The best segmentation of a word builds on that of its beginnings. Distinct words are
therefore taken as a trie: in alphabetical order, each goes on from the scores and
token counts of the letters it shares with the word before. A beginning is scored
once for all words that share it.

The pieces come from a vocabulary file, their probabilities from the texts: all
distinct words are segmented, the pieces counted, and both repeated with the new
probabilities until the segmentations hardly become likelier.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.session import shared_folder

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Words whose counts a worker remembers or adds up at once, so that memory stays bounded.
CACHED_WORDS = 500_000
#: Letters beyond which a word's states are not kept for the next word.
LONG_WORD = 1_000
#: Texts split into words at once.
TEXTS_AT_ONCE = 200
#: Estimation ends when a round makes the texts likelier by no more than this share of their log probability.
GAIN = 0.001


def first_scores(path: str) -> dict[str, float]:
    """Log probabilities to start from: Zipf's law over the vocabulary's pieces, which lie in order of merging."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ordinary, 1)}


#: After a number of letters: best score, its tokens, start of its last token, and the pieces begun but not ended,
#: each as (score and tokens before it, its start, its node).
State = tuple[float, int, int, list]


class WordTrie:
    """Forward scores of words, walked through in order: what a word shares with the one before is kept.

    Words in order visit the trie of their letters branch by branch, so only the branch
    at hand is stored. The vocabulary's pieces lie in a trie, too, and are followed only
    as far as some piece goes on.
    """

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}
        self.pieces_by_letter: dict = {}
        for piece, score in scores.items():
            node = self.pieces_by_letter
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = score
        self.word = ""
        self.path: list[State] = [(0.0, 0, 0, [])]

    def extend(self, state: State, letter: str, end: int) -> State:
        """The state after one more letter, which is the one at ``end``; of equal scores the fewest tokens win."""
        before, before_tokens, _, begun = state
        best, tokens, last = -math.inf, 0, end
        going_on = []
        for score, count, start, node in begun:
            node = node.get(letter)
            if node is not None:
                going_on.append((score, count, start, node))
                if "" in node:
                    score += node[""]
                    if score > best or (score == best and count + 1 < tokens):
                        best, tokens, last = score, count + 1, start
        node = self.pieces_by_letter.get(letter)
        if node is not None:
            going_on.append((before, before_tokens, end, node))
        if node is not None and "" in node:
            score, count = before + node[""], before_tokens + 1
        else:
            # A letter outside the vocabulary is spelled as its bytes.
            width = len(letter.encode("utf-8", "surrogatepass"))
            score, count = before + self.unknown * width, before_tokens + width
        if score > best or (score == best and count < tokens):
            best, tokens, last = score, count, end
        return best, tokens, last, going_on

    def follow(self, word: str) -> list[State]:
        """The states after 0, 1, 2 ... letters of a word."""
        path, extend = self.path, self.extend
        shared = len(os.path.commonprefix((word, self.word)))
        del path[shared + 1 :]
        state = path[-1]
        for end in range(shared, len(word)):
            state = extend(state, word[end], end)
            path.append(state)
        self.word = word
        return path

    def long_states(self, word: str) -> Iterator[State]:
        """The same after each letter of a very long word, without keeping them."""
        state = self.path[0]
        for end, letter in enumerate(word):
            state = self.extend(state, letter, end)
            yield state

    def count(self, word: str) -> int:
        """Tokens of the best segmentation; of equally good ones, the fewest."""
        if len(word) <= LONG_WORD:
            return self.follow(word)[-1][1]
        tokens = 0
        for _, tokens, _, _ in self.long_states(word):
            pass
        return tokens

    def count_all(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each list of words. Distinct words are scored once, in order, and remembered."""
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        new = set().union(*texts).difference(self.counts)
        for word in sorted(new):
            self.counts[word] = self.count(WORD_START + word)
        return [sum(map(self.counts.__getitem__, words)) for words in texts]

    def pieces(self, word: str) -> Iterator[str]:
        """The tokens of the best segmentation, last one first."""
        end = len(word)
        if end <= LONG_WORD:
            path = self.follow(word)
            while end:
                start = path[end][2]
                yield word[start:end]
                end = start
            return
        starts = array("q", (state[2] for state in self.long_states(word)))
        while end:
            start = starts[end - 1]
            yield word[start:end]
            end = start


@lru_cache(maxsize=1)
def word_trie(scores: tuple[tuple[str, float], ...]) -> WordTrie:
    """One per worker process, which serves many tasks."""
    return WordTrie(dict(scores))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").split())
            if len(counts) > CACHED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def learn_scores(docs: DataFrame, vocabulary: str, text_column: str = "text") -> dict[str, float]:
    """Log probabilities of the vocabulary's pieces in the best segmentations of all words of ``docs``.

    Every piece counts once more than it occurs, so none is impossible. The counts
    are whole numbers, so the same rows give the same result in any order.
    """
    shared_folder(docs.sparkSession)
    words = docs.select(F.col(text_column)).mapInArrow(count_words, "word string, times long")
    words = words.groupBy("word").agg(F.sum("times").alias("times")).sortWithinPartitions("word").checkpoint()
    scores = first_scores(vocabulary)
    before = -math.inf
    while True:
        found = dict(words.mapInArrow(piece_counter(scores), "piece string, times long").groupBy("piece").agg(F.sum("times")).collect())
        total = math.log(sum(found.values()) + len(scores))
        scores = {piece: math.log(found.get(piece, 0) + 1) - total for piece in scores}
        likelihood = math.fsum((found.get(piece, 0) + 1) * score for piece, score in scores.items())
        if likelihood - before <= -GAIN * likelihood:
            return scores
        before = likelihood


def piece_counter(scores: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = WordTrie(scores)
        found = dict.fromkeys(scores, 0)
        for batch in batches:
            for word, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for piece in trie.pieces(WORD_START + word):
                    if piece in found:
                        found[piece] += times
        used = {piece: times for piece, times in found.items() if times}
        yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.string()), pa.array(list(used.values()), pa.int64())], ["piece", "times"])

    return count_pieces


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, words, tokens) for every row, over whole texts split at white space.

    A NULL or empty text has none of either. Repeated rows are counted each. An
    empty table gives an empty result. The probabilities of the vocabulary's pieces
    are learned from the same texts first.
    """
    learned = learn_scores(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), text_column)
    scores = tuple(learned.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = word_trie(scores)
        for batch in batches:
            words: list[int] = []
            tokens: list[int] = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = [(text.as_py() or "").split() for text in batch.column(1).slice(start, TEXTS_AT_ONCE)]
                words += map(len, texts)
                tokens += trie.count_all(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "words", "tokens"]
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, words long, tokens long")
