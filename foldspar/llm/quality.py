"""Evaluate text quality using threshold rules on length, symbols, stop words and lines.

The rules compile to one expression of built-in functions, so evaluation is a single projection
with no shuffle and no Python UDFs. Most default rules follow Rae et al. (2021).
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.text import WORD, let, matches, text_or_empty
from foldspar.operators.joins import unique_column_name
from foldspar.operators.materialize import collect_bounded

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "upper-case letters",
    "n_letter_words": "words with a letter",
    "n_stop_words": "stop words of any listed language, in lower case or capitalised; null in another language",
    "n_repeat_words": "words in a window of three that occurs twice or more, its first occurrence included",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "line_chars": "code points in lines with a word",
    "dup_line_chars": "code points in those that equal an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

StopWords = Mapping[str, Collection[str]]

# The most common function words of each language, keyed by ISO 639-1 code.
STOP_WORDS = {
    "en": "the be to of and that have with a in is it for was on as".split(),
    "fr": "le la les de des du et un une en que est pour dans".split(),
    "de": "der die das und in den von zu mit sich ist nicht ein".split(),
    "es": "el la los las de del y que en se por con para".split(),
    "it": "il di che e per non".split(),
    "pt": "o os do da em não".split(),
    "nl": "het een van dat".split(),
    "ru": "и в не на что с".split(),
}

_SYMBOL = r"[#*$%&|<>]"
_WORD_WITHOUT_LETTER = r"\s[^\s\p{L}]++(?!\S)"
_BULLET_LINE = r"^\s*+[-*•·]\s"
_ELLIPSIS_AT_LINE_END = r"[.…](?<=\.\.\.|…)[^\S\n]*+(?:\n|\z)"
_WINDOW_WORDS = 3
_START_BITS = 31


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``COUNTS``, or on its ratio to another. A zero denominator never fails a rule."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - COUNTS.keys():
            raise ValueError(
                f"rule {self.name!r} names the unknown count {unknown.pop()!r}"
            )

    def broken(self, counts: Column) -> Column:
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))


DEFAULT_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.4),
    Rule("few_letters", "n_letter_words", "n_words", at_least=0.7),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("repeated_line_text", "dup_line_chars", "line_chars", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Read rules from a DataFrame with the columns name, count, per, at_least and at_most, and sort them by name."""
    rows = collect_bounded(
        rules_df.select(*[field.name for field in fields(Rule)]), "quality rules"
    )
    return sorted((Rule(*row) for row in rows), key=lambda rule: rule.name)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: StopWords = STOP_WORDS,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add the ``COUNTS``, the names of violated rules as ``failed_rules``, and ``kept``, true if no rule failed.

    Each row is evaluated independently on its full text, in near-linear time. A null or empty text has all counts 0
    and is too short by default. No default rule limits maximum length. Stop word rules are skipped for rows
    whose ``lang`` has no stop word list, but still apply if ``lang`` is null or the column is missing.
    """
    result_col = unique_column_name(docs, "_verdict")
    evaluated = docs.withColumn(
        result_col, _verdict(docs, rules, stop_words, text, lang)
    )
    counts = F.col(result_col)["counts"]
    failed_rules = F.col(result_col)["failed"]
    output_columns = {name: counts[name] for name in COUNTS} | {
        "failed_rules": failed_rules,
        "kept": F.size(failed_rules) == 0,
    }
    return evaluated.withColumns(output_columns).drop(result_col)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: StopWords = STOP_WORDS,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged and without deduplicating them."""
    return docs.filter(
        F.size(_verdict(docs, rules, stop_words, text, lang)["failed"]) == 0
    )


def _verdict(
    docs: DataFrame, rules: Sequence[Rule], stop_words: StopWords, text: str, lang: str
) -> Column:
    def apply_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *[F.when(rule.broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failed_rules).alias("failed")
        )

    body = text_or_empty(text)
    language = text_or_empty(lang) if lang in docs.columns else F.lit("")
    check_stop_words = F.regexp_extract(F.lower(language), "^[a-z]*", 0).isin(
        "", *stop_words
    )
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    tokenized = F.struct(matches(body, WORD).alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda doc: _quality_counts(
                body, doc["words"], doc["lines"], stop_words, check_stop_words
            ),
        ),
        apply_rules,
    )


def _quality_counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: StopWords,
    check_stop_words: Column,
) -> Column:
    def total_length(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    stop_word_variants = sorted(
        {
            case(word)
            for word_list in stop_words.values()
            for word in word_list
            for case in (str.lower, str.title)
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": total_length(words),
        "n_symbols": F.size(matches(text, _SYMBOL)),
        "n_capitals": total_length(matches(text, r"\p{Lu}+")),
        "n_letter_words": F.size(words)
        - F.size(matches(F.concat(F.lit(" "), text), _WORD_WITHOUT_LETTER)),
        "n_stop_words": F.when(
            check_stop_words,
            F.size(F.filter(words, lambda word: word.isin(stop_word_variants))),
        ),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_WORDS, _repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "line_chars": total_length(lines),
        "dup_line_chars": total_length(lines) - total_length(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
        ),
        "n_ellipsis_lines": F.size(matches(text, _ELLIPSIS_AT_LINE_END)),
    }
    return F.struct(*[counts[name].cast("bigint").alias(name) for name in COUNTS])


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as integers, with a hash in the high bits and the start index in the low bits.
    Only those with equal hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    encoded_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_ngram
    )
    candidates = _filter_duplicate_items(
        encoded_ngrams, lambda encoded: F.shiftright(encoded, _START_BITS)
    )
    starts = _filter_duplicate_items(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )["start"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent after sorting."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *[key(F.get(sorted_items, i + step)) for step in (-1, 1)]
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
