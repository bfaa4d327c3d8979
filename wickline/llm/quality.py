"""Quality filters with thresholds calibrated to bound the false rejection rate.

The thresholds form a grid of levels from lenient to strict that is fixed before any label is seen.
On a labelled holdout set, an exact binomial test checks whether each level rejects at most a given
fraction of a stratum's good documents. The levels are nested, so testing them in order needs no
multiple-testing correction; the error probability is split equally across strata (Bonferroni). This
is "Learn then Test" by Angelopoulos et al. (2021). Everything here runs in the JVM.
"""

import math
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count_distinct,
    count_if,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wickline.llm.columns import (
    WORD_PATTERN,
    attach,
    unique_column_name,
    let,
    sanitise_text,
    with_struct_fields,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

Rules = Mapping[str, tuple[float, float]]

# Maps each signal to its (most lenient, strictest) upper threshold.
DEFAULT_RULES: Rules = MappingProxyType(
    {
        "symbol_share": (0.4, 0.01),
        "capital_share": (0.9, 0.1),
        "non_letter_share": (0.9, 0.2),
        "dup_line_share": (0.9, 0.2),
    }
)
N_THRESHOLD_LEVELS = 20


def with_quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add per-document counts, the ratios that ``DEFAULT_RULES`` checks, and ``base_failed``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in repeated 8-word
    windows). A text fails the base rules if it has under 20 words or over 30% repeated words.
    Null and empty texts get all zeros and therefore fail. Duplicate rows get the same values, and
    empty input gives empty output. Existing columns with these names are overwritten; all other
    columns are preserved.
    """
    text = sanitise_text(text_col)
    word_counts = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).alias("all"),
            length(concat_ws("", words)).alias("chars"),
            _count_repeated_words(words).alias("repeated"),
        ),
    )
    line_counts = let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        lambda lines: struct(
            size(lines).alias("all"), _count_duplicates(lines).alias("repeated")
        ),
    )
    counts = struct(
        word_counts.alias("words"),
        line_counts.alias("lines"),
        _count_chars_excluding(text, "[^#*$%&|<>]").alias("symbols"),
        _count_chars_excluding(text, r"\P{Lu}").alias("capitals"),
        _count_chars_excluding(text, r"[\p{L}\s\p{M}]").alias("non_letters"),
    )
    return with_struct_fields(docs, let(counts, _build_signals_struct))


def calibrate_thresholds(
    holdout: DataFrame,
    is_good: Column,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select a threshold level for each stratum from labelled rows with quality signals.

    With probability at least ``1 - error_probability``, every stratum's selected level rejects at
    most ``max_false_rejection`` of the good documents that pass the base rules, provided the
    holdout is an independent sample of them. Among the levels that pass the binomial test, the one
    that maximises bad rejections minus good rejections is selected; ties go to the most lenient.

    Rows with a null label are ignored, and null is a valid stratum. A stratum with too few good
    documents for any level to pass is omitted, so an empty holdout gives no rows. The output
    columns are ``stratum``, ``rung`` (the level index), ``cutoffs``, ``n_good``, ``good_rejected``,
    ``bad_rejected`` and ``p_value``.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "need 0 < max_false_rejection < 1 and 0 < error_probability < 0.5"
        )
    good = col("good")
    rejected = _exceeds_any_threshold(col("cutoffs"), rules)
    level_stats = (
        holdout.filter(is_good.isNotNull() & ~col("base_failed"))
        .select(_stratum_key(strata).alias("stratum"), is_good.alias("good"), *rules)
        .select("*", posexplode(_build_threshold_grid(rules)).alias("rung", "cutoffs"))
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            count_if(good).alias("n_good"),
            count_if(good & rejected).alias("good_rejected"),
            count_if(~good & rejected).alias("bad_rejected"),
        )
    )
    n_strata = level_stats.select(count_distinct("stratum")).scalar()
    # Skip counts above the mean: their p-value exceeds 0.5, so they can never pass the test.
    p_value = when(
        col("good_rejected") <= col("n_good") * max_false_rejection,
        binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
    )
    net_loss = col("good_rejected") - col("bad_rejected")
    rank_window = Window.partitionBy("stratum").orderBy(net_loss, "rung")
    return (
        level_stats.withColumn("p_value", p_value)
        .filter(col("p_value") * n_strata <= error_probability)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def with_quality_verdict(
    signals: DataFrame, calibration: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add ``broken_rules`` (the signals that exceed their stratum's thresholds) and ``kept``.

    A row is kept if it passes the base rules and exceeds no threshold. A value equal to its
    threshold passes. Rows in an uncalibrated stratum are checked against the base rules only.
    """
    thresholds_col = unique_column_name(signals, "_cutoffs")
    rules = calibration.schema["cutoffs"].dataType.names
    violations = [
        when(_exceeds_any_threshold(col(thresholds_col), [rule]), rule)
        for rule in rules
    ]
    return (
        attach(
            signals,
            _stratum_key(strata),
            calibration.select("stratum", "cutoffs"),
            thresholds_col,
        )
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop(thresholds_col)
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""
    log_odds = math.log(rate) - math.log1p(-rate)

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k) + log_odds
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    return aggregate(
        array_remove(sequence(lit(0), successes), 0),
        struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def _build_signals_struct(counts: Column) -> Column:
    words, lines = counts["words"], counts["lines"]

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    n_words = words["all"].cast("long")
    n_repeated = words["repeated"].cast("long")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return struct(
        n_words.alias("n_words"),
        words["chars"].cast("long").alias("word_chars"),
        counts["symbols"].cast("long").alias("n_symbols"),
        lines["repeated"].cast("long").alias("n_dup_lines"),
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        safe_ratio(counts["symbols"], words["chars"]).alias("symbol_share"),
        safe_ratio(counts["capitals"], words["chars"]).alias("capital_share"),
        safe_ratio(counts["non_letters"], words["chars"]).alias("non_letter_share"),
        safe_ratio(lines["repeated"], lines["all"]).alias("dup_line_share"),
    )


def _count_chars_excluding(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"{character_class}+", ""))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts; windows are sorted only if there are duplicate hashes.
    """

    def build_window(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    windows = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_window)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(let(_window_hashes(words), _count_duplicates) == 0, 0)
        .otherwise(
            let(let(sort_array(windows), _find_repeated_starts), _count_covered_words)
        )
    )


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each window of ``width`` words (a power of two) by combining its halves' hashes."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        first, second = (
            F.slice(half_hashes, start, size(half_hashes) - half)
            for start in (1, half + 1)
        )
        return zip_with(
            first, second, lambda left, right: shiftleft(left, half).bitwiseXOR(right)
        )

    return let(_window_hashes(words, half), combine_halves)


def _find_repeated_starts(ordered: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        neighbours = (get(ordered, index - 1)["text"], get(ordered, index + 1)["text"])
        return window["text"].isin(*neighbours)

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)


def _stratum_key(strata: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in strata)).cast("array<string>")


def _build_threshold_grid(rules: Rules) -> Column:
    """Build the thresholds for every level, spaced geometrically from lenient to strict."""
    levels = []
    for level in range(N_THRESHOLD_LEVELS):
        thresholds = [
            lit(
                float(
                    lenient * (strict / lenient) ** (level / (N_THRESHOLD_LEVELS - 1))
                )
            ).alias(signal)
            for signal, (lenient, strict) in rules.items()
        ]
        levels.append(struct(*thresholds))
    return array(*levels)


def _exceeds_any_threshold(
    thresholds: Column, signals: Sequence[str] | Rules
) -> Column:
    return array_contains(
        array(*(col(name) > thresholds[name] for name in signals)), True
    )
