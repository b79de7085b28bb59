"""Identify the language of texts by their most frequent letter n-grams.

Each language keeps its most frequent n-grams in order of frequency. A text is
given the language whose order is closest to its own: an n-gram counts by how
many places it is away, or by the whole profile length if the language lacks it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: N-grams in a profile, as many for a text as for a language.
PROFILE_LENGTH = 400
#: Letters counted at a time, which bounds the memory a long text takes.
COUNTED_AT_ONCE = 1 << 18
SPACE = 32
#: Bits of a code point; three of them fit one signed 64-bit number.
BITS = 21


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def spaced_letters(text: str) -> np.ndarray:
    """Lower-case letters as code points, one space before, between and after words; empty without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = letter_table()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points = np.concatenate(([SPACE], np.where(letter, points, SPACE), [SPACE]))
    return points[np.concatenate(([True], (points[1:] != SPACE) | (points[:-1] != SPACE)))]


def merge_counts(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal n-grams; n-grams come back in ascending order."""
    order = np.argsort(ngrams, kind="stable")
    ngrams, counts = ngrams[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], ngrams[1:] != ngrams[:-1])))
    return ngrams[first], np.add.reduceat(counts, first)


def count_ngrams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three letters with their counts; words are marked by spaces at their ends."""
    found = []
    for start in range(0, len(points), COUNTED_AT_ONCE):
        part = points[start : start + COUNTED_AT_ONCE + 2]
        one = part[:COUNTED_AT_ONCE]
        two = part[:-1][:COUNTED_AT_ONCE] << BITS | part[1 : COUNTED_AT_ONCE + 1]
        three = (part[:-2] << 2 * BITS | part[1:-1] << BITS | part[2:])[part[1:-1] != SPACE]
        found.append(np.unique(np.concatenate((one[one != SPACE], two, three)), return_counts=True))
    if len(found) == 1:
        return found[0]
    return merge_counts(*(np.concatenate(column) for column in zip(*found, strict=True)))


def most_frequent(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: n-grams by falling count, ties by code."""
    return ngrams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages, all n-grams in any of their profiles, and each one's place per language."""

    languages: list[str]
    ngrams: np.ndarray
    places: np.ndarray

    @classmethod
    def from_profiles(cls, profiles: dict[str, list[int]]) -> LanguageProfiles:
        languages = sorted(profiles)
        ngrams = np.unique(np.concatenate([np.empty(0, np.int64), *(np.array(profiles[x], np.int64) for x in languages)]))
        places = np.full((len(languages), len(ngrams)), PROFILE_LENGTH, np.int64)
        for row, language in enumerate(languages):
            places[row, np.searchsorted(ngrams, profiles[language])] = np.arange(len(profiles[language]))
        return cls(languages, ngrams, places)

    def distances(self, text: str) -> np.ndarray | None:
        """Per language the mean places an n-gram of the text is away, as a share of the profile length."""
        points = spaced_letters(text)
        if not len(points) or not self.languages:
            return None
        profile = most_frequent(*count_ngrams(points))
        at = np.searchsorted(self.ngrams, profile)
        at[at == len(self.ngrams)] = 0
        away = np.abs(self.places[:, at] - np.arange(len(profile)))
        known = (self.ngrams[at] == profile) & (self.places[:, at] < PROFILE_LENGTH)
        return np.where(known, away, PROFILE_LENGTH).mean(axis=1) / PROFILE_LENGTH


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageProfiles:
    """Profiles of every language that labels a row with letters; all such texts are counted whole.

    Rows with a NULL text or label are left out. Counts are summed in each task
    before they are shuffled. What reaches the driver is one profile of
    ``PROFILE_LENGTH`` numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(language: str, points: list[np.ndarray]) -> None:
            more = count_ngrams(np.concatenate(points))
            old = totals.get(language)
            totals[language] = merge_counts(*map(np.concatenate, zip(old, more, strict=True))) if old else more

        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                points = spaced_letters(text.as_py())
                if not len(points):
                    continue
                waiting.setdefault(language, []).append(points)
                if sum(map(len, waiting[language][-64:])) >= COUNTED_AT_ONCE or len(waiting[language]) >= 64:
                    add(language, waiting.pop(language))
            for language, points in waiting.items():
                add(language, points)
        for language, (ngrams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(ngrams)), pa.array(ngrams), pa.array(counts.astype(np.int64))],
                ["lang", "ngram", "documents"],
            )

    counted = (
        labelled.select(F.col(text_column), F.col(lang_column))
        .dropna()
        .mapInArrow(count, "lang string, ngram long, documents long")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("documents"), "ngram"))
    rows = (
        counted.groupBy("lang", "ngram")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("place", place)
        .where(F.col("place") <= PROFILE_LENGTH)
        .groupBy("lang")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "ngram"))), lambda x: x["ngram"]).alias("profile"))
        .collect()
    )
    return LanguageProfiles.from_profiles({row["lang"]: row["profile"] for row in rows})


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang``, ``score`` and ``distance`` for a whole text.

    The score is how much closer the language is than the next one, 0 to 1. The
    distance is 0 for a text with the profile's own order and 1 for one that
    shares no n-gram with it. A NULL text, one without letters, and any text
    where no language was learned gives ``und``, score 0 and distance 1.
    """

    @F.pandas_udf("lang string, score double, distance double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            distances = profiles.distances(value) if value else None
            if distances is None:
                rows.append((UNKNOWN, 0.0, 1.0))
                continue
            best = int(distances.argmin())
            nearest = distances[best]
            others = np.delete(distances, best)
            following = others.min() if len(others) else 1.0
            score = 1 - nearest / following if following else 0.0
            rows.append((profiles.languages[best], float(score), float(nearest)))
        return pd.DataFrame(rows, columns=["lang", "score", "distance"])

    # Spark runs a deterministic function again for each filter on its result.
    return identify.asNondeterministic()(text)
