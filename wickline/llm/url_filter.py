"""URL filtering with host and path rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter. A URL's hash selects one block of eight words
and one bit in each, so a lookup is a single join with a small table. Only possible matches go on to
an exact join with the blocklist, which removes false positives. Everything here runs in the JVM.
"""

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)

from wickline.llm.columns import nested_literal, unique_column_name, let
from wickline.llm.stages import settle

ALLOW, BLOCK = "allow", "block"

_BLOCK_WORDS = 8
# The filter is broadcast, so cap it at 64 MiB. Overfilling only raises the false positive rate.
_MAX_BLOCKS = 1 << 20
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"
_RULE_SCHEMA = "struct<rank: int, verdict: string, host: string, path: string>"


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    The scheme, user, ``www.``, default ports, trailing dots and slashes, fragment and tracking
    parameters are dropped, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(url_path(url), lit("/"))
    parameters = F.filter(
        split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = let(array_join(sort_array(parameters), "&"), _null_if_empty)
    return concat(let(host, _null_if_empty), concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (``allow`` or ``block``).

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL matches that of a ``url`` in ``blocklist``. A null URL or one
    without ``://`` has an empty host and path and is allowed. Each row of ``pages`` yields exactly
    one output row, even with duplicates in either input, and either input may be empty. URLs are
    compared without truncation. Existing columns with the five output names are overwritten, and
    all others are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    url = col(url_col).cast("string")
    parsed = with_blocklist_flag(pages, blocklist, url_col, bits_per_url).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    rule_col = unique_column_name(pages, "_deciding")
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return (
        _with_matching_rule(parsed, rules, rule_col)
        .withColumn("rule", concat(col(rule_col)["host"], col(rule_col)["path"]))
        .withColumn("verdict", coalesce(col(rule_col)["verdict"], blocklist_verdict))
        .drop(rule_col)
    )


def with_blocklist_flag(
    pages: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    bits_per_url: float = 16,
) -> DataFrame:
    """Add a non-null ``listed`` flag for whether the page's canonical URL is in the blocklist.

    Pages that the Bloom filter rules out are not shuffled.
    """
    key_col, block_col, words_col = (
        unique_column_name(pages, name) for name in ("_entry", "_block", "_words")
    )
    listed_urls = blocklist.select(
        canonical_url(col("url").cast("string")).alias(key_col)
    )
    entries = settle(listed_urls.distinct()).dropna()
    n_blocks = min(
        int(entries.count() * bits_per_url) // (64 * _BLOCK_WORDS) + 1, _MAX_BLOCKS
    )
    block_id = pmod(xxhash64(key_col), lit(n_blocks))
    masks = _bloom_block_masks(col(key_col))
    bloom_filter = entries.groupBy(block_id.alias(block_col)).agg(
        array(*map(bit_or, masks)).alias(words_col)
    )

    probed = (
        pages.withColumn(key_col, canonical_url(col(url_col).cast("string")))
        .drop("listed")
        .withColumn(block_col, block_id)
        .join(broadcast(bloom_filter), block_col, "left")
    )
    bits_set = (col(words_col)[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks))
    might_match = reduce(and_, bits_set, isnotnull(key_col)).eqNullSafe(True)
    flagged_entries = entries.withColumn("listed", lit(True))
    checked = (
        probed.filter(might_match)
        .join(flagged_entries, key_col, "left")
        .drop(key_col, block_col, words_col)
    )
    ruled_out = (
        probed.filter(~might_match)
        .drop(key_col, block_col, words_col)
        .withColumn("listed", lit(False))
    )
    return checked.withColumn("listed", isnotnull("listed")).union(ruled_out)


def _bloom_block_masks(key: Column) -> list[Column]:
    """Return a single-bit mask for each word of the key's Bloom filter block."""
    key_hash = xxhash64(lit("bits"), key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOCK_WORDS)
    )
    one = lit(1).cast("long")
    return [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]


def _with_matching_rule(
    pages: DataFrame, rules: Sequence[UrlRule], rule_col: str
) -> DataFrame:
    """Add the highest-priority matching rule as ``rule_col``, without shuffling ``pages``.

    Runs one broadcast join on the host suffix for each distinct label count among the rule hosts.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_records = [
        {**rule._asdict(), "rank": rank, "host": rule.host.lower()}
        for rank, rule in enumerate(sorted_rules)
    ]
    suffix_col = unique_column_name(pages, "_site")
    host_rules_col = unique_column_name(pages, "_rules")
    rules_by_host = (
        pages.sparkSession.range(1, numPartitions=1)
        .select(
            explode(nested_literal(rule_records, f"array<{_RULE_SCHEMA}>")).alias(
                "rule"
            )
        )
        .groupBy(col("rule.host").alias(suffix_col))
        .agg(collect_list("rule").alias(host_rules_col))
    )
    best_match = array_min(
        F.filter(host_rules_col, lambda rule: col("path").startswith(rule["path"]))
    )
    pages = pages.withColumn(rule_col, lit(None).cast(_RULE_SCHEMA))
    for n_labels in sorted({rule.host.count(".") + 1 for rule in rules}):
        # The rules already fit in driver memory, which bounds the broadcast size.
        pages = (
            pages.withColumn(suffix_col, substring_index("host", ".", -n_labels))
            .join(broadcast(rules_by_host), suffix_col, "left")
            .withColumn(rule_col, least(rule_col, best_match))
            .drop(suffix_col, host_rules_col)
        )
    return pages


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)
