"""URL filtering by explicit rules and by empirical-Bayes host reputation.

The bad-page rate is estimated hierarchically by public suffix, registered domain and host. Each
level has a beta prior centred on its parent's estimate, with a strength fitted from the variance
between groups at that level. A host is blocked only when its posterior lower bound exceeds the
threshold, so a single bad page is not enough to block it. Hosts without labels fall back to their
domain's estimate. Everything runs as built-in Spark expressions.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.expressions import ascii_lower
from shiftledger.llm.labels import average_labels_per_doc
from shiftledger.llm.tables import whole_text
from shiftledger.operators.skew import build_lookup_table
from shiftledger.sources.workspace import materialize_as_parquet


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr com.tw edu.au github.io gov.uk net.au org.au org.uk".split()
)

# Terms that indicate gambling, adult or unsolicited-sales pages.
SPAM_TERMS = tuple(
    "bets betting casino escort jackpot payday pills poker porn spam viagra xxx".split()
)

_HOST_LEVELS = ("suffix", "domain", "site")

# The fitted prior strength is clamped to this range, in pseudo-counts of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each page ``(page_id, url)``, given ``url_labels`` ``(url, bad)``.

    The longest matching rule applies, with ties broken by input order. If no rule matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_share`` with the given confidence.
    The result has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the posterior mean
    and lower bound as ``bad_share`` and ``bad_share_bound``.

    A null URL, or one without ``://``, has an empty host and path and is treated like a host with
    an unknown suffix. Labels that are null or have no host are ignored, and duplicate labels all
    count. Duplicate pages each produce an output row, and other columns are ignored.
    """
    reputations, global_share, prior_strength = _compute_reputations(
        url_labels, suffixes
    )
    enriched_pages = _with_url_parts(pages.select("page_id", "url"), suffixes)
    for level, estimates in reputations.items():
        enriched_pages = enriched_pages.join(estimates, level, "left")

    bad_share = F.coalesce(
        *(f"{level}_share" for level in reversed(_HOST_LEVELS)), F.lit(global_share)
    )
    lower_bound = _wilson_lower_bound(
        bad_share, F.coalesce("site_pages", F.lit(0)) + prior_strength, confidence
    )
    reputation_verdict = F.when(lower_bound > max_bad_share, "block").otherwise("allow")
    return enriched_pages.withColumn("fit", _find_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.concat("fit.host", "fit.path").alias("rule"),
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        bad_share.alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def learn_bad_terms(
    docs: DataFrame,
    labels: DataFrame,
    min_precision: float = 0.7,
    max_documents: int = 10_000,
    max_terms: int = 1_000,
) -> list[str]:
    """Learn words that predict a label of 1 from ``(doc_id, text)`` and ``(doc_id, label)`` rows.

    A word qualifies if, with 99% confidence, at least ``min_precision`` of the texts containing it
    are bad. Duplicate texts count once. At most ``max_documents`` labelled documents are sampled by
    a hash of their ids, and the top ``max_terms`` words by precision lower bound are returned. Null
    ids and labels are ignored; without labels the result is empty.
    """
    sample = (
        average_labels_per_doc(labels)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = (
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    ranked_terms = (
        texts.select(
            "label",
            F.explode(F.array_distinct(_split_words(F.col("text")))).alias("word"),
        )
        .groupBy("word")
        .agg(_wilson_lower_bound(F.avg("label"), F.count("*"), 0.99).alias("precision"))
        .filter((F.col("precision") >= min_precision) & (F.col("word") != ""))
        .orderBy(F.desc("precision"), "word")
    )
    return [row.word for row in ranked_terms.take(max_terms)]


def label_pages_by_content(
    pages: DataFrame,
    spam_terms: Sequence[str] = SPAM_TERMS,
    max_symbol_share: float = 0.08,
) -> DataFrame:
    """Label pages ``(url, html)`` by their visible text, for use when human labels are unavailable.

    ``bad`` is true if the visible text contains a spam term or too many symbols, and null if there
    is no visible text. The terms can come from :func:`learn_bad_terms`.
    """
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w++;"
    visible_text = F.col("shown")
    symbol_count = F.regexp_count(visible_text, F.lit(r"[!#$%&*|~^]"))
    has_spam_term = F.arrays_overlap(
        _split_words(visible_text), F.lit(list(spam_terms)).cast("array<string>")
    )
    is_bad = F.when(
        visible_text.rlike(r"\S"),
        (symbol_count > max_symbol_share * F.length(visible_text)) | has_spam_term,
    )
    stripped_html = F.regexp_replace(whole_text("html"), markup_pattern, " ").alias(
        "shown"
    )
    return pages.select("url", stripped_html).select("url", is_bad.alias("bad"))


def _split_words(text: Column) -> Column:
    return F.split(F.lower(text), r"\P{L}+")


def _with_url_parts(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Parse ``url`` into ``host``, ``path``, ``site``, ``domain`` and ``suffix`` columns.

    The site is the host without user info, port or trailing dot. An IP address is its own domain.
    """
    url, url_pattern = whole_text("url"), r"://([^/?#]*)([^?#]*)"
    site = F.col("site")

    def last_labels(count: int) -> Column:
        return F.substring_index(site, ".", -count)

    is_ip_address = site.rlike(r"^(?:[0-9.]+|\[.*\])\z")
    has_two_label_suffix = last_labels(2).isin(*suffixes)
    return (
        df.withColumn("host", ascii_lower(F.regexp_extract(url, url_pattern, 1)))
        .withColumn("path", F.regexp_extract(url, url_pattern, 2))
        .withColumn("site", F.regexp_replace("host", r"^.*@|\.?(?::[0-9]*)?\z", ""))
        .withColumn(
            "domain",
            F.when(is_ip_address, site)
            .when(has_two_label_suffix, last_labels(3))
            .otherwise(last_labels(2)),
        )
        .withColumn(
            "suffix",
            F.when(is_ip_address, "#")
            .when(has_two_label_suffix, last_labels(2))
            .otherwise(last_labels(1)),
        )
    )


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = F.array(
        *(F.struct(*map(F.lit, rule)) for rule in longest_first)
    ).cast("array<struct<verdict: string, host: string, path: string>>")

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    return F.get(F.filter(rules_array, matches_url), 0)


def _compute_reputations(
    url_labels: DataFrame, suffixes: Sequence[str]
) -> tuple[dict[str, DataFrame], float, float]:
    """Return posterior means by level, the global bad-page rate and the host prior strength."""
    labelled = _with_url_parts(
        url_labels.select("url", F.col("bad").cast("boolean")), suffixes
    )
    site_counts = materialize_as_parquet(
        labelled.groupBy(*_HOST_LEVELS).agg(
            F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
        ),
        "host-outcomes",
    ).filter((F.col("site") != "") & (F.col("pages") > 0))
    aggregations = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    total_pages, total_bad = site_counts.agg(*aggregations).first()
    global_share = ((total_bad or 0) + 1) / ((total_pages or 0) + 2)

    reputations: dict[str, DataFrame] = {}
    for parent, level in zip((None, *_HOST_LEVELS), _HOST_LEVELS):
        if parent is None:
            groups = build_lookup_table(site_counts, [level], *aggregations).withColumn(
                "prior", F.lit(global_share)
            )
        else:
            priors = reputations[parent].select(
                parent, F.col(f"{parent}_share").alias("prior")
            )
            groups = build_lookup_table(
                site_counts, [parent, level], *aggregations
            ).join(priors, parent)
        prior_strength = _estimate_prior_strength(groups)
        posterior_mean = (F.col("bad") + prior_strength * F.col("prior")) / (
            F.col("pages") + prior_strength
        )
        reputations[level] = materialize_as_parquet(
            groups.select(
                level,
                posterior_mean.alias(f"{level}_share"),
                F.col("pages").alias(f"{level}_pages"),
            ),
            f"{level}-reputation",
        )
    return reputations, global_share, prior_strength


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's strength, in pseudo-counts of pages, by the method of moments.

    Under a beta-binomial with correlation r = 1 / (strength + 1), a group of n pages has an
    expected squared z-score of 1 + (n - 1) r.
    """
    pages, prior = F.col("pages"), F.col("prior")
    squared_z_score = F.try_divide(
        (F.col("bad") - pages * prior) ** 2, pages * prior * (1 - prior)
    )
    (correlation,) = groups.agg(
        F.try_divide(F.sum(squared_z_score - 1), F.sum(pages - 1))
    ).first()
    if correlation is None:
        return _WEAKEST_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


def _wilson_lower_bound(mean: Column, sample_size: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile with the one-sided Wilson score bound."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(mean * (1 - mean) / sample_size + z**2 / (4 * sample_size**2))
    return F.greatest(
        (mean + z**2 / (2 * sample_size) - margin) / (1 + z**2 / sample_size),
        F.lit(0.0),
    )
