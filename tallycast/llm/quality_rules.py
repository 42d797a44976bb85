"""Evaluate document quality with threshold rules compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, count_where
from tallycast.llm.corpus import text_or_empty

# In Spark regular expressions, whitespace is the space character plus the range from tab to carriage return.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for have in is it of on that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "con del el es las lo los no para por se una y"
).split()

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each metric to its (numerator, denominator) counts. The denominator is None for a plain count.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeated_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Threshold rule that fails a document whose `measure` is below `least` or above `most`. Boundary values pass.

    Documents with fewer than `from_words` words are exempt, since ratios are unreliable for short texts.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )


BASE_RULES = (
    QualityRule("too_short", "words", least=20),
    QualityRule("repeated_passages", "repeated_word_ratio", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_length", least=2.5, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.03, from_words=50),
    QualityRule("few_letters", "non_letter_ratio", most=0.5),
    QualityRule("shouting", "capital_ratio", most=0.5),
    QualityRule("stuttering", "stutter_ratio", most=0.3),
    QualityRule("duplicate_lines", "duplicate_line_ratio", most=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", most=0.9),
    QualityRule("trailing_off", "ellipsis_line_ratio", most=0.5),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, the `failed_rules` names in rule order, and a `kept` flag for each row.

    Words are whitespace-delimited. `word_chars` counts their code points, `n_dup_lines` counts non-blank lines that
    duplicate an earlier line, and `n_repeat_words` counts words covered by any 8-gram that occurs more than once.
    All counts are 0 for null or empty text, and a ratio with a zero denominator never fails a rule. Rows are
    evaluated independently, regardless of id.
    """
    results = documents.select(
        "doc_id", compile_rules(text_or_empty(), rules, stop_words).alias("verdict")
    )
    return results.select(
        "doc_id", "verdict.*", (F.size("verdict.failed_rules") == 0).alias("kept")
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return documents.filter(
        F.size(compile_rules(text_or_empty(), rules, stop_words)["failed_rules"]) == 0
    )


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Compile the rules into one struct expression containing the `COUNT_COLUMNS` and `failed_rules`.

    The text is split once, and only the required counts are computed.
    """
    count_names = dict.fromkeys(
        [
            *COUNT_COLUMNS,
            *(name for rule in rules for name in METRICS[rule.measure] if name),
        ]
    )

    def compute_counts(parts: Column) -> Column:
        builders = _count_expression_builders(
            text, parts["words"], parts["lines"], stop_words
        )
        return F.struct(
            *(builders[name]().cast("bigint").alias(name) for name in count_names)
        )

    def apply_rules(counts: Column) -> Column:
        failed = F.array(
            *(F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            F.array_compact(failed).alias("failed_rules"),
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        bind(F.struct(words.alias("words"), lines.alias("lines")), compute_counts),
        apply_rules,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = METRICS[rule.measure]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < F.lit(rule.least)) | (value > F.lit(rule.most))
    )


def _count_expression_builders(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Callable[[], Column]]:
    return {
        "n_words": lambda: F.size(words),
        "word_chars": lambda: F.length(F.concat_ws("", words)),
        "n_symbols": lambda: F.regexp_count(text, F.lit(SYMBOL)),
        "n_non_letters": lambda: F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": lambda: F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": lambda: count_where(words, lambda word: word.isin(*stop_words)),
        "n_stutters": lambda: F.size(
            F.filter(words, lambda word, index: word == F.get(words, index + 1))
        ),
        "n_repeat_words": lambda: _count_words_in_repeated_windows(words),
        "n_lines": lambda: F.size(lines),
        "n_dup_lines": lambda: F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": lambda: count_where(
            lines, lambda line: line.rlike(BULLET_LINE)
        ),
        "n_ellipsis_lines": lambda: count_where(
            lines, lambda line: line.rlike(ELLIPSIS_LINE)
        ),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of `REPEAT_WINDOW` words.

    Sorting makes duplicates adjacent. Cheap hashes are sorted first, so only the few n-grams with matching hashes
    need to be sorted by their full text.
    """

    def hash_ngram(start: Column) -> Column:
        partial_hash = F.hash(
            *(
                words[start + offset]
                for offset in (0, REPEAT_WINDOW // 2, REPEAT_WINDOW - 1)
            )
        )
        return F.shiftleft(partial_hash.cast("bigint"), 32) + start

    def extract_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        deltas = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            deltas,
            F.lit(0),
            lambda acc, delta: acc + F.least(delta, F.lit(REPEAT_WINDOW)),
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    candidates = F.transform(
        _filter_to_duplicates(hashes, lambda entry: F.shiftright(entry, 32)),
        extract_ngram,
    )
    starts = _filter_to_duplicates(candidates, lambda entry: entry["words"])["start"]
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(F.sort_array(starts), count_covered_words)
    ).otherwise(0)


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose `key` occurs more than once. `key` must be a prefix of the entries' sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(ordered, index - 1))) | (
                key(entry) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return bind(F.sort_array(entries), keep_duplicates)
