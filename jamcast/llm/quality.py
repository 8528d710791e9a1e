"""Quality rules: plain counts, and how much a text resembles trusted ones (after Xie et al. 2023).

The n-grams of a text are its words, its pairs of neighbours (with its start and end as neighbours too)
and its runs of punctuation, which show junk in any language. They are hashed into a fixed number of
buckets. One multinomial over the buckets is counted on trusted texts and one on the whole raw corpus.
A document's score is the mean log-ratio of the two over its n-grams. Only bucket counts are shuffled,
and scoring needs no shuffle at all.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jamcast.llm.documents import flatten_row
from jamcast.operators.joins import semi_join_keys
from jamcast.storage.scratch import checkpoint_with_metrics

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Weights are whole thousandths of a nat, so a score doesn't depend on the order of its sum.
WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """For each n-gram bucket, the log of its trusted share over its raw share, in ``WEIGHT_UNIT``s."""

    weights: tuple[int, ...]


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    Most of a raw corpus is fine, so a good text scores near 0 and junk far below it. The default
    rejects a text whose average n-gram is about a fifth less likely among the trusted ones.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.25


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose id is labelled with ``quality`` 1, and never as poor or ``toxic``."""
    verdicts = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    good = verdicts.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
    return semi_join_keys(docs, checkpoint_with_metrics(good), "doc_id")


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = 1 << 15,
    prior_count: float = 10.0,
) -> LikelihoodRatio:
    """Count the n-grams in every ``text`` of both tables.

    The trusted multinomial is smoothed towards the raw one, as if each bucket had ``prior_count``
    more n-grams that occur just as the raw corpus predicts. Buckets with little evidence therefore
    weigh little, and without trusted words all weights are 0.
    """
    texts = raw.selectExpr("text", "0 AS is_trusted").union(
        trusted.selectExpr("text", "1 AS is_trusted")
    )
    grams = _apply_to_word_hashes(
        col("text"), lambda words, pairs: _ngrams(col("text"), words, pairs)
    )
    counts = (
        texts.select("is_trusted", explode(array(grams)).alias("grams"))
        .select("is_trusted", explode("grams").alias("gram"))
        .groupBy(pmod("gram", lit(buckets)).alias("bucket"))
        .agg(
            F.sum("is_trusted").alias("trusted"),
            F.sum(1 - col("is_trusted")).alias("raw"),
        )
        .collect()
    )
    trusted_per_raw = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    weights = [0] * buckets
    for row in counts:
        ratio = (row.trusted + prior_count) / (row.raw * trusted_per_raw + prior_count)
        weights[row.bucket] = round(WEIGHT_UNIT * math.log(ratio))
    return LikelihoodRatio(tuple(weights))


def assess_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the figures of each whole ``text`` and the verdict. Words are split at ASCII white space.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``)
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in a window of eight that occurs more than once in the text
    - ``score``: the mean log-ratio per n-gram, in nats
    - ``base_failed``: too few words, or too many of them repeated
    - ``kept``: not that, and a score of at least the minimum

    A null or blank text has all figures 0 and fails. Each row is judged by its text alone, so equal
    texts get equal verdicts. Columns with these names are replaced, and no rows give no rows.
    """
    assessed = _with_quality_metrics(docs, model, rules)
    return flatten_row(
        assessed, **{name: col(name) for name in assessed.columns if name != "row"}
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged."""
    return flatten_row(_with_quality_metrics(docs, model, rules).where("kept"))


def _with_quality_metrics(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    text = coalesce("text", lit(""))

    def word_figures(words: Column, pairs: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _count_repeated_words(pairs).cast("long").alias("n_repeat_words"),
            _evaluate_once(
                _ngrams(text, words, pairs), lambda grams: _mean_weight(grams, model)
            ).alias("score"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    measured = docs.select(
        struct("*").alias("row"),
        length(_replace_chars(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _evaluate_once(lines, lambda it: size(it) - size(array_distinct(it)))
        .cast("long")
        .alias("n_dup_lines"),
        # Coming from a generator, the figures aren't computed again for each filter that uses them.
        inline(array(_apply_to_word_hashes(text, word_figures))),
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return measured.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
        f"NOT base_failed AND score >= double('{rules.min_score}') AS kept",
    )


def _mean_weight(grams: Column, model: LikelihoodRatio) -> Column:
    # As one string the table reaches the JVM in a single call, where it is folded into a constant.
    weights = from_json(lit(json.dumps(model.weights)), "array<int>")

    def add_weight(total: Column, gram: Column) -> Column:
        return total + get(weights, pmod(gram, lit(len(model.weights))).cast("int"))

    return (
        aggregate(grams, lit(0).cast("long"), add_weight)
        / WEIGHT_UNIT
        / greatest(size(grams), lit(1))
    )


def _count_repeated_words(pairs: Column) -> Column:
    """How many words lie in a recurring window, given the hashes of all pairs of neighbours."""

    def covered(starts: Column) -> Column:
        def words_added(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, words_added), lit(0), lambda total, more: total + more
        )

    def recurring_starts(ordered: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(ordered, index - 1)["hash"], get(ordered, index + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def count(windows: Column) -> Column:
        located = transform(
            windows, lambda it, start: struct(it.alias("hash"), start.alias("start"))
        )
        by_sorting = _evaluate_once(
            _evaluate_once(sort_array(located), recurring_starts), covered
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            by_sorting
        )

    return _evaluate_once(
        _evaluate_once(
            _double_ngram_width(pairs, 2), lambda fours: _double_ngram_width(fours, 4)
        ),
        count,
    )


def _apply_to_word_hashes(
    text: Column, use: Callable[[Column, Column], Column]
) -> Column:
    """``use`` of the hashes of a text's words, and of their pairs."""
    # Splitting at one plain character needs no regular expression.
    split = array_remove(
        F.split(_replace_chars(text, WHITE_SPACE.strip(" "), " "), " "), ""
    )
    hashes = transform(split, lambda word: xxhash64(word))
    return _evaluate_once(
        hashes,
        lambda words: _evaluate_once(
            _double_ngram_width(words, 1), lambda pairs: use(words, pairs)
        ),
    )


def _ngrams(text: Column, words: Column, pairs: Column) -> Column:
    runs = transform(
        regexp_extract_all(text, lit(r"\p{Punct}+"), 0), lambda run: xxhash64(run)
    )
    return when(size(words) > 0, concat(words, pairs, runs)).otherwise(words)


def _double_ngram_width(hashes: Column, width: int) -> Column:
    """From the hashes of all runs of ``width`` words, those of all runs twice as long.

    Runs that reach over an end of the text are included. Each does so by another amount, so none recurs.
    """
    earlier = concat(array_repeat(lit(0).cast("long"), width), hashes)
    return zip_with(hashes, earlier, lambda second, first: xxhash64(second, first))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even if a lambda refers to it per element."""
    return transform(array(value), use)[0]


def _replace_chars(text: Column, characters: str, replacement: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text
