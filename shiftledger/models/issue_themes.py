"""Extract recurring themes from crew comments, at a finer grain than the fixed activity list.

Comments are a line or two long, too short for a topic model, but crews name things consistently
and usually at the start of a comment: "cap chute", "carton erector". A theme is therefore a
frequent bigram whose words co-occur far more often than chance and that tends to start a comment.
Boilerplate such as "line stopped" also meets these criteria, but is excluded because it is not
specific to any activity. Each entry is assigned to the first theme it mentions, which keeps the
minutes additive.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.numeric import clip_at_zero
from shiftledger.functions.text import (
    normalize_text,
    normalize_comment,
    extract_bigrams,
    words,
)
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.timelog import logged_minutes
from shiftledger.sources.schemas import COMMENT_FIELDS
from shiftledger.sources.workspace import checkpoint_dataframe

NO_THEME = "(no theme)"

# Minimum number of entries a term must appear in, regardless of the size of the log.
MIN_ENTRIES = 5

# Minimum normalised pointwise mutual information (NPMI): 0 is chance, 1 is perfect co-occurrence.
_MIN_COHESION = 0.5

# Boilerplate such as "called maintenance" is frequent too, but starts a smaller share of comments.
_MIN_OPENING_SHARE = 0.25

# Minimum distance between a theme's activity distribution and the overall one, as a fraction of
# the expected distance for a theme logged under a single activity.
_MIN_DISTINCTIVENESS = 0.35

_NUM_KEYWORDS = 5


def extract_issue_themes(
    time_log: DataFrame, min_entries: int = MIN_ENTRIES, language: str = "english"
) -> DataFrame:
    """Return one row per theme, plus one for entries without a theme.

    Each row has the entry count, lost minutes, distinctive keywords and most frequent activity.
    A low ``main_activity_share`` means the theme is split across activities; several themes with
    the same main activity mean that the activity covers several distinct issues.
    """
    entries = time_log.select(
        normalize_comment(F.concat_ws(". ", *COMMENT_FIELDS)).alias("text"),
        normalize_text("description").alias("activity"),
        clip_at_zero(logged_minutes()).alias("minutes"),
    )
    activities = checkpoint_dataframe(
        entries.groupBy("activity").agg(
            F.count("*").alias("filed"), F.sum("minutes").alias("lost")
        )
    )
    labelled_count = F.when(F.isnotnull("activity"), F.col("filed"))
    total_entries, total_minutes, total_labelled, simpson_index = activities.agg(
        F.sum("filed"),
        F.sum("lost"),
        F.sum(labelled_count),
        F.sum(labelled_count**2) / F.sum(labelled_count) ** 2,
    ).first()
    activity_shares = activities.select(
        "activity", (labelled_count / (total_labelled or 1)).alias("usual")
    )
    terms = _find_frequent_terms(
        entries, activity_shares, total_entries or 0, min_entries, language
    )
    themes = _select_themes(terms, _MIN_DISTINCTIVENESS * (1 - (simpson_index or 1)))

    # Count each theme's words and, under a null term, its entries per activity in a single pass.
    theme_counts = checkpoint_dataframe(
        _with_first_theme(entries, themes)
        .withColumn(
            "term", F.explode(F.array_append(words("text"), F.lit(None).cast("string")))
        )
        .groupBy(
            "theme",
            "term",
            F.when(F.isnull("term"), F.col("activity")).alias("activity"),
        )
        .agg(F.count("*").alias("entries"), F.sum("minutes").alias("minutes"))
    )
    sort_key = F.struct(-F.col("entries"), "activity", "entries")
    top_activity = F.min(F.when(F.isnotnull("activity"), sort_key))
    return (
        theme_counts.filter(F.isnull("term"))
        .groupBy("theme")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("minutes").alias("minutes"),
            F.try_divide(F.sum("minutes"), F.lit(total_minutes)).alias("minutes_share"),
            F.count("activity").alias("activities"),
            top_activity["activity"].alias("main_activity"),
            (top_activity["entries"] / F.sum("entries")).alias("main_activity_share"),
        )
        .join(_extract_keywords(theme_counts, terms), "theme", "left")
        .withColumn("keywords", F.coalesce("keywords", F.array()))
    )


def _find_frequent_terms(
    entries: DataFrame,
    activity_shares: DataFrame,
    count: int,
    min_entries: int,
    language: str,
) -> DataFrame:
    """Return frequent words and bigrams without stop words, with their ``share`` of the entries.

    ``distinction`` is the total variation distance between a term's activity distribution and the
    overall distribution in ``activity_shares``.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords(language))), " "
    )
    exploded_terms = F.posexplode(
        F.concat(extract_bigrams("text"), words("text"))
    ).alias("nth", "term")
    term_activity_counts = checkpoint_dataframe(
        entries.select("activity", exploded_terms)
        .groupBy("term", "activity")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("nth") == 0).alias("openings"),
        )
        .filter(~F.arrays_overlap(F.split("term", " "), stop_words))
    )
    term_totals = build_lookup_table(
        term_activity_counts,
        ["term"],
        F.sum("entries").alias("mentions"),
        (F.sum("openings") / F.sum("entries")).alias("opening_share"),
        F.sum(F.when(F.isnotnull("activity"), F.col("entries"))).alias("filed"),
    ).filter(F.col("mentions") >= min_entries)
    excess_share = clip_at_zero(F.col("entries") / F.col("filed") - F.col("usual"))
    return checkpoint_dataframe(
        term_activity_counts.join(activity_shares, "activity", "left")
        .join(term_totals, "term")
        .groupBy(
            "term", (F.col("mentions") / (count + 1)).alias("share"), "opening_share"
        )
        .agg(
            F.when(F.count("usual") > 0, F.sum(excess_share))
            .otherwise(1)
            .alias("distinction")
        )
    )


def _select_themes(terms: DataFrame, min_distinction: float) -> DataFrame:
    """Select the bigrams that meet the cohesion, opening share and distinction thresholds."""
    bigrams = terms.filter(F.col("term").contains(" ")).withColumns(
        {
            "first": F.substring_index("term", " ", 1),
            "second": F.substring_index("term", " ", -1),
        }
    )
    shares = terms.select("term", "share")
    cohesion = F.log(F.expr("share / (first_share * second_share)")) / -F.log("share")
    return (
        bigrams.filter(F.col("opening_share") >= _MIN_OPENING_SHARE)
        .filter(F.col("distinction") >= min_distinction)
        .join(shares.toDF("first", "first_share"), "first")
        .join(shares.toDF("second", "second_share"), "second")
        .filter(cohesion >= _MIN_COHESION)
        .select(F.col("term").alias("theme"))
    )


def _with_first_theme(entries: DataFrame, themes: DataFrame) -> DataFrame:
    comments = entries.withColumn("comment", F.unhex(F.md5("text")))
    theme_mentions = comments.select(
        "comment", F.posexplode(extract_bigrams("text")).alias("nth", "theme")
    ).join(themes, "theme", "left_semi")
    first_themes = build_lookup_table(
        theme_mentions, ["comment"], F.min_by("theme", "nth").alias("theme")
    )
    return comments.join(first_themes, "comment", "left").fillna({"theme": NO_THEME})


def _extract_keywords(theme_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each theme's most over-represented words, excluding those in the theme itself."""
    theme_window = Window.partitionBy("theme")
    share_in_theme = F.col("entries") / F.max("entries").over(theme_window)
    return (
        theme_counts.filter(F.col("theme") != NO_THEME)
        .join(terms, "term")
        .withColumn("weight", share_in_theme * F.log(share_in_theme / F.col("share")))
        .filter(
            (F.col("weight") > 0)
            & ~F.array_contains(F.split("theme", " "), F.col("term"))
        )
        .withColumn(
            "rank", F.row_number().over(theme_window.orderBy(F.desc("weight"), "term"))
        )
        .filter(F.col("rank") <= _NUM_KEYWORDS)
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias(
                "keywords"
            )
        )
    )
