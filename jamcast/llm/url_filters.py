"""URL allowlist and blocklist rules, matched with equi-joins to scale to any number of rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These candidates
are prefiltered against the rules' digest prefixes, a table far smaller than the rules. The few that
remain are verified against the full digest, and the longest matching rule takes precedence.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from jamcast.llm.documents import flatten_row
from jamcast.operators.joins import skew_aware_join
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    df: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and
    the path from there to ``?``, ``#`` or the end. A rule (``host``, ``path``, ``verdict``) matches
    its host and all subdomains if its path is a prefix of the URL's. The longest rule wins; ties go
    to block rules, then to the longer host. If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path covers
    the whole host, and one without a host or verdict is ignored. Each row is returned once, including
    duplicates. The four output columns are overwritten if present. Empty input produces empty output.
    """
    index = _build_rule_index(rules)
    url = coalesce("url", lit(""))
    parsed_df = df.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    # Truncate URLs to the parts that rules can match, so each distinct key is evaluated only once.
    label_counts = sorted(index.figures["label_counts"])
    path_lengths = sorted(index.figures["path_lengths"])
    join_keys = {
        "site": substring_index("host", ".", -max(label_counts, default=0)),
        "folder": substring("path", 1, max(path_lengths, default=0)),
    }
    parsed_df = parsed_df.withColumns(join_keys)
    candidates = (
        parsed_df.select(*join_keys)
        .distinct()
        .withColumn("labels", explode(lit(label_counts).cast("array<int>")))
        .withColumn("characters", explode(lit(path_lengths).cast("array<int>")))
        .where(
            (col("labels") <= _label_count("site"))
            & (col("characters") <= length("folder"))
        )
        .withColumn(
            "digest",
            _digest("substring_index(site, '.', -labels)", "left(folder, characters)"),
        )
    )

    prefix = (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, -10)
        .cast("long")
        .alias("prefix")
    )
    prefixes = checkpoint_with_metrics(index.frame.select(prefix).distinct())
    prefix_matches = skew_aware_join(
        candidates.select(*join_keys, "digest", prefix),
        prefixes,
        ["prefix"],
        "left_semi",
    )
    matches = skew_aware_join(
        prefix_matches, index.part("digest", "precedence"), ["digest"], "inner"
    )
    best_matches = checkpoint_with_metrics(
        matches.groupBy(*join_keys).agg(F.max("precedence").alias("winner"))
    )
    return flatten_row(
        skew_aware_join(parsed_df, best_matches, list(join_keys)),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _build_rule_index(rules: DataFrame) -> MeasuredFrame:
    """Compute each rule's ``digest`` and ``precedence``, with distinct label counts and path lengths as metrics."""
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    precedence = f"""struct(length(host || path) AS length, verdict = '{BLOCK}' AS blocks,
                            length(host) AS host_length, host || path AS rule, verdict)"""
    index = checkpoint_with_metrics(
        valid_rules.withColumns(
            {"digest": _digest("host", "path"), "precedence": expr(precedence)}
        ),
        label_counts=collect_set(_label_count("host")),
        path_lengths=collect_set(length("path")),
        misspelt=F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
    )
    if index.figures["misspelt"] is not None:
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {index.figures['misspelt']!r}"
        )
    return index


def _digest(host: str, path: str) -> Column:
    # A URL's host and path cannot contain "?", so it is an unambiguous delimiter.
    return expr(f"sha2(concat({host}, '?', {path}), 256)")


def _label_count(host: str) -> Column:
    return size(split(host, r"\."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
