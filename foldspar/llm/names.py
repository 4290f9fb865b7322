"""Distinguish person names from other capitalised words using spelling and context features.

One logistic regression scores how name-like a word is from the log odds of its character n-grams. A second classifies
each pair of adjacent capitalised words using both word scores, the connector between them and the surrounding tokens.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import regex

from foldspar.llm.name_examples import generate_labelled_sentences
from foldspar.models.softmax import Curvature, minimise
from foldspar.sources.saved import Saveable

CAPITALISED = regex.compile(r"\b\p{Lu}(?:[\p{L}\p{M}]|[-'’](?=\p{Lu}))++")

# Separators allowed between two words of a name, including initials and surname particles.
NAME_CONNECTOR = r" (?:\p{Lu}\. ?){0,3}(?:(?:v[ao]n(?: de[nr]?)?|de(?: la)?|del|della|da|di|dos|du|bin|ibn|ter) |[ae]l-)?"

# Capitalisation is not a useful signal in longer runs of capitalised words, such as headlines.
_MAX_RUN_WORDS = 6

_WORD = r"\p{Lu}(?=['’]|\p{Ll})(?:[\p{L}\p{M}]|[-'’](?=\p{Lu}))++"
_RUN = regex.compile(rf"\b(?P<word>{_WORD})(?:{NAME_CONNECTOR}(?P<word>{_WORD}))+")
_TOKEN_BEFORE = regex.compile(r"(?r)(\p{L}{1,20}|[^ ]|) ?")
_TOKEN_AFTER = regex.compile(r" ?(\p{L}{1,20}|[^ ]|)")
_NGRAM_LENGTHS = (1, 2, 3, 4)
_MIN_FEATURE_COUNT = 5


class WordPair(NamedTuple):
    """Two adjacent capitalised words with their start offsets and context features."""

    words: tuple[str, str]
    starts: tuple[int, int]
    context: list[str]


def _find_word_pairs(text: str) -> Iterator[WordPair]:
    for run in _RUN.finditer(text):
        spans = run.spans("word")
        prev_token = _TOKEN_BEFORE.match(text, endpos=run.start())[1]
        next_token = _TOKEN_AFTER.match(text, run.end())[1]
        for (start, end), (next_start, next_end) in pairwise(
            spans if len(spans) <= _MAX_RUN_WORDS else ()
        ):
            connector = text[end:next_start]
            words = (text[start:end].lower(), text[next_start:next_end].lower())
            context = [
                "before " + ("." if prev_token in ".!?\n" else prev_token.lower()),
                "after " + ("." if next_token in ".!?\n" else next_token.lower()),
                "link "
                + (
                    "initial"
                    if "." in connector
                    else "particle" if connector.strip() else "space"
                ),
                *["opens a sentence"]
                * (prev_token in ".!?\n" and start == run.start()),
            ]
            if words[0] != words[1]:
                yield WordPair(words, (start, next_start), context)


def _char_ngrams(word: str) -> set[str]:
    padded = f"<{word}>"
    return {
        padded[i : i + length]
        for length in _NGRAM_LENGTHS
        for i in range(len(padded) - length + 1)
    }


def _kind(ngram: str) -> str:
    """Return an n-gram's weight-sharing key: length and position, as suffixes may be more informative than infixes."""
    return f"{len(ngram)} {ngram.startswith('<')} {ngram.endswith('>')}"


def _fit_logistic_regression(
    examples: Sequence[Mapping[str, float]], labels: Sequence[bool]
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression and return its bias and feature weights. Rare features are excluded."""
    feature_names = sorted(
        name
        for name, n in Counter(key for row in examples for key in row).items()
        if n >= _MIN_FEATURE_COUNT
    )
    matrix = np.array(
        [[row.get(name, 0.0) for name in feature_names] for row in examples]
    )
    y = np.array(labels, int)
    neg_coefs, pos_coefs = minimise(
        lambda params: {0: Curvature.of(matrix, y, params[0])},
        {0: (2, len(feature_names))},
        10.0,
        1e-8,
    )[0]
    bias, *weights = (pos_coefs - neg_coefs).round(6).tolist()
    return bias, dict(zip(feature_names, weights, strict=True))


def _features(pair: WordPair, scores: Iterable[float]) -> dict[str, float]:
    min_score, max_score = sorted(scores)
    return dict.fromkeys(pair.context, 1.0) | {
        "weaker word": min_score,
        "stronger word": max_score,
    }


@dataclass(frozen=True)
class NameModel(Saveable):
    """Person name classifier.

    ``grams`` and ``prior`` score unseen words, ``known`` scores training words, and ``weights`` and ``bias`` score pairs.
    """

    grams: Mapping[str, float]
    prior: float
    known: Mapping[str, float]
    weights: Mapping[str, float]
    bias: float

    @classmethod
    def fit(cls, sentences: Iterable[str], max_sentences: int = 20_000) -> "NameModel":
        """Train on up to ``max_sentences`` sentences with person names marked by square brackets."""
        pairs = []
        labels = []
        vocab = {True: set(), False: set()}
        for sentence in islice(sentences, max_sentences):
            parts = regex.split(r"[\[\]]", sentence)
            in_name = [bool(i % 2) for i, part in enumerate(parts) for _ in part]
            for pair in _find_word_pairs("".join(parts)):
                pairs.append(pair)
                labels.append(all(in_name[start] for start in pair.starts))
                for word, start in zip(pair.words, pair.starts, strict=True):
                    vocab[in_name[start]].add(word)
        if len(set(labels)) < 2:
            raise ValueError(
                "the sentences must have both names and other pairs of capitalised words"
            )
        counts = {
            label: Counter(ngram for word in words for ngram in _char_ngrams(word))
            for label, words in vocab.items()
        }

        def log_odds(ngram: str, held_out_word: str | None = None) -> float:
            class_counts = [
                counts[label][ngram] - (held_out_word in vocab[label])
                for label in (True, False)
            ]
            return math.log(
                (class_counts[0] + 0.5)
                / (class_counts[1] * counts[True].total() / counts[False].total() + 0.5)
            )

        def leave_one_out_log_odds(word: str) -> Counter:
            """Sum log odds by n-gram kind, excluding the word's own counts to avoid overfitting to spelling."""
            sums = Counter()
            for ngram in sorted(_char_ngrams(word)):
                sums[_kind(ngram)] += log_odds(ngram, word)
            return sums

        word_features = {
            word: leave_one_out_log_odds(word)
            for word in sorted(vocab[True] | vocab[False])
        }
        prior, kind_weights = _fit_logistic_regression(
            list(word_features.values()),
            [word in vocab[True] for word in word_features],
        )
        scores = {
            w: _signed_score(
                prior, (kind_weights.get(k, 0) * x for k, x in features.items())
            )
            for w, features in word_features.items()
        }
        bias, weights = _fit_logistic_regression(
            [_features(pair, map(scores.get, pair.words)) for pair in pairs], labels
        )
        ngram_scores = {
            ngram: kind_weights.get(_kind(ngram), 0) * log_odds(ngram)
            for ngram in counts[True] | counts[False]
        }
        known_scores = {
            word: float((word in vocab[True]) - (word in vocab[False]))
            for word in word_features
        }
        return cls(ngram_scores, prior, known_scores, weights, bias)

    def likeness(self, word: str) -> float:
        """Score how name-like a lowercase word's spelling is, from -1 to 1."""
        return self.known.get(word) or _signed_score(
            self.prior, (self.grams.get(ngram, 0.0) for ngram in _char_ngrams(word))
        )

    def names_in(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offsets of each word pair classified as part of one name (probability above 0.5)."""
        for pair in _find_word_pairs(text):
            features = _features(pair, map(self.likeness, pair.words))
            if (
                self.bias
                + sum(
                    self.weights.get(name, 0.0) * value
                    for name, value in features.items()
                )
                > 0
            ):
                yield pair.starts


@cache
def default_model() -> NameModel:
    """Return a model trained on synthetic English sentences. Training on real labelled text gives higher recall."""
    return NameModel.fit(generate_labelled_sentences())


def _signed_score(prior: float, log_odds: Iterable[float]) -> float:
    return math.tanh((prior + math.fsum(log_odds)) / 2)
