"""Detect credentials in text using known patterns and a randomness score from two character-level Markov models.

Training and scanning use only built-in functions, and scanning is a single pass with no shuffle.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, array_literal
from tallycast.llm.corpus import hash_bucket, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """Rule selecting leftmost, non-overlapping `regex` matches whose `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_REGEX, group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", r"(?<![\w+/-])[\w+/-]{16,}={0,2}")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
N_CODES = 128
# Interpolation weight of the character-class estimate in each transition probability. This keeps words in
# languages missing from the training samples from being classified as random.
CLASS_WEIGHT = 0.4

# Words common in code identifiers and config keys, regardless of the language of the surrounding text.
CODE_WORDS = """
    access add address all api app array auth buffer build by cache call check class client close code column config
    connect content context copy count create current data date default delete entry error event exception factory
    field file filter find for format from function get group handler has header host http id image index info init
    input instance is item json key last length level link list load local lock log manager map max message method
    model name new next node number object of on open option order output page parse path port process property query
    queue read remove request resource response result row run save search server service session set size source
    start state status stream string system table task test text thread time to type update url user value version
    view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Lookup table of log-likelihood ratios for character transitions.

    Index `N_CODES * previous + next` holds ln P(next | previous, random) - ln P(next | previous, non-random).
    """

    log_ratios: list[float]

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII string, summed over its character transitions."""
        lookup = array_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _char_transitions(value),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from character transition counts in the `sample` column, grouped by the `is_random` label.

    Null samples, null labels and characters outside the candidate alphabet are ignored. A label with no samples
    gets a uniform distribution, so a model fitted on empty input classifies no string as random.
    """
    runs = F.regexp_extract_all("sample", F.lit(r"[A-Za-z0-9+/_=-]{2,}"), 0)
    transitions = samples.select(
        "is_random",
        F.explode(F.flatten(F.transform(runs, _char_transitions))).alias("transition"),
    )
    counts = {True: Counter(), False: Counter(), None: Counter()}
    for label, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[label][tuple(map(chr, divmod(transition, N_CODES)))] = count
    random_probs = _estimate_transition_probs(counts[True])
    non_random_probs = _estimate_transition_probs(counts[False])
    log_ratios = [0.0] * N_CODES**2
    for (src, dst), prob in random_probs.items():
        log_ratios[ord(src) * N_CODES + ord(dst)] = round(
            math.log(prob / non_random_probs[src, dst]), 4
        )
    return RandomnessModel(log_ratios)


def samples_from_corpus(
    documents: DataFrame, max_phrases: int = 5_000, n_sources: int = 5_000
) -> DataFrame:
    """Generate labelled samples from up to `max_phrases` hash-sampled three-word phrases in an unlabelled corpus.

    Phrases come from about `n_sources` documents, sampled from the whole corpus by a hash of id and text, so the
    cost of phrase selection does not grow with corpus size.

    Negative (non-random) samples format each phrase, and an equal number of `CODE_WORDS`, as identifiers and paths;
    they also include separator lines. Positive (random) samples are SHA-256 digests in common key encodings.
    """
    phrases = F.regexp_extract_all(
        text_or_empty(), F.lit(r"(?<!\S)[A-Za-z]{2,30}+(?: [A-Za-z]{2,30}+){2}"), 0
    )
    source_docs = documents.filter(
        hash_bucket(max(documents.count(), 1), "doc_id", text_or_empty()) < n_sources
    )
    sampled = source_docs.select(
        F.xxhash64("doc_id").alias("seed"), F.explode(phrases).alias("phrase")
    )
    sampled = sampled.select("phrase", F.xxhash64("seed", "phrase").alias("draw"))
    sampled = sampled.orderBy("draw", "phrase").limit(max_phrases)
    words = array_literal(CODE_WORDS, "array<string>")
    code_phrase = F.concat_ws(
        " ",
        *(
            words[hash_bucket(len(CODE_WORDS), "draw", F.lit(i)).cast("int")]
            for i in range(3)
        ),
    )
    sampled = sampled.select(
        "draw", F.explode(F.array("phrase", code_phrase)).alias("phrase")
    )

    lower = F.lower("phrase")
    digest = F.sha2(F.concat_ws(" ", "draw", "phrase"), 256)
    pascal_case = F.replace(F.initcap(lower), F.lit(" "))
    b64 = F.base64(F.unhex(digest))
    snake_case = F.translate(lower, " ", "_")
    negatives = F.array(
        F.replace(lower, F.lit(" ")),
        F.upper(F.replace(lower, F.lit(" "))),
        pascal_case,
        snake_case,
        F.upper(snake_case),
        F.translate(lower, " ", "/"),
        F.concat_ws("-", F.translate(lower, " ", "-"), F.pmod("draw", F.lit(3000))),
        F.lit("--- ___ === +++ ///"),
    )
    letters = F.regexp_replace(b64, "[^A-Za-z]", "")
    positives = F.array(
        digest,
        F.upper(digest),
        b64,
        F.translate(b64, "+/=", "-_"),
        letters,
        F.reverse(letters),
    )
    samples_by_label = F.create_map(F.lit(False), negatives, F.lit(True), positives)
    labelled = sampled.select(F.explode(samples_by_label).alias("is_random", "forms"))
    return labelled.select("is_random", F.explode("forms").alias("sample"))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    min_log_ratio: float = 8.0,
    min_log_ratio_per_character: float = 0.2,
) -> DataFrame:
    """Return `doc_id` and the detected `spans` (`kind`, `start`, exclusive `end`, in code points) for each row.

    Spans come from matches of `patterns`. Strings of 16 or more characters whose log-likelihood ratio meets both
    thresholds are also reported, with kind `random`, unless a pattern match already covers them. Spans are sorted
    by start, then by pattern order, with `random` last. Null or empty text has no spans. Rows are scanned
    independently, regardless of id.
    """
    text = text_or_empty()

    def is_random(span: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio),
            (span["end"] - span["start"]) * min_log_ratio_per_character,
        )
        return model.log_ratio(span["value"]) >= threshold

    def is_known_pattern(span: Column) -> Column:
        return span["rank"] < len(patterns)

    def null_if_covered(span: Column, max_known_end: Column) -> Column:
        output_span = F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        )
        return F.when(
            is_known_pattern(span) | (span["end"] > max_known_end), output_span
        )

    def drop_covered(spans: Column) -> Column:
        known_ends = F.transform(
            spans, lambda span: F.when(is_known_pattern(span), span["end"]).otherwise(0)
        )
        return F.array_compact(
            F.zip_with(spans, _prefix_scan(known_ends, F.greatest), null_if_covered)
        )

    known = [
        _find_match_spans(text, pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    random = F.filter(
        _find_match_spans(text, CANDIDATE_PATTERN, len(patterns)), is_random
    )
    return documents.select(
        "doc_id",
        bind(F.sort_array(F.concat(*known, random)), drop_covered).alias("spans"),
    )


def _find_match_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return a pattern's match spans, with offsets derived from the cumulative lengths of matches and gaps."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        values = (
            F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )
        spans = F.transform(
            F.arrays_zip(
                matches.alias("match"), ends.alias("end"), values.alias("value")
            ),
            build_span,
        )
        spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= pattern.min_length
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_span(entry: Column) -> Column:
        return F.struct(
            (entry["end"] - F.length(entry["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            entry["end"].alias("end"),
            F.lit(pattern.kind).alias("kind"),
            entry["value"].alias("value"),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern.regex), 0), compute_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Stride doubling keeps the cost at O(n log n) for any number of matches."""

    def apply_scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: F.coalesce(
                combine(F.get(acc, index - stride), value), value
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        apply_scan_step,
    )


def _char_transitions(value: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, prev_idx: codes[prev_idx] * N_CODES + code,
        )

    return bind(
        F.transform(F.split(value, ""), lambda character: F.ascii(character)),
        encode_bigrams,
    )


def _estimate_transition_probs(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate P(next | previous) for all pairs by interpolating add-one smoothed character and class estimates."""
    alphabet, probs = "".join(CHARACTER_CLASSES), {}
    totals = {
        src: sum(counts[src, dst] for dst in alphabet) + len(alphabet)
        for src in alphabet
    }
    for src_class in CHARACTER_CLASSES:
        for dst_class in CHARACTER_CLASSES:
            pairs = [(src, dst) for src in src_class for dst in dst_class]
            class_prob = (
                sum(counts[pair] + 1 for pair in pairs)
                / sum(map(totals.get, src_class))
                / len(dst_class)
            )
            for src, dst in pairs:
                probs[src, dst] = (
                    CLASS_WEIGHT * class_prob
                    + (1 - CLASS_WEIGHT) * (counts[src, dst] + 1) / totals[src]
                )
    return probs
