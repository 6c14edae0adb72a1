"""Find the most similar entries from earlier shifts of the same plant for every log entry.

This is an exact similarity join on the Jaccard similarity of the comments' word sets. Comments are
highly repetitive, so entries are grouped instead of being compared pairwise:

* Entries with the same word set share a ``wording`` key and are looked up once per shift.
* A word that occurs in only one of a plant's word sets cannot contribute to a match. Word sets of
  equal size that differ only in such words share a ``profile`` key, and the join runs on profiles.
  A stock phrase with a new serial number in each entry therefore collapses into one profile.
* With its words sorted by ascending frequency, a profile can reach the threshold only with profiles
  that share a word in its prefix. Only prefix words enter the inverted index, and each pair is
  emitted once, under its rarest shared word (prefix and positional filtering; Xiao et al., 2008).
* Rare words are hashed into buckets (``shelf``), whose number grows with the plant's size. A
  profile is shuffled once per bucket it needs, and its postings are generated there. Only frequent
  words are shuffled as individual postings.
* Each word set or profile tracks its latest few entries as of each shift. These are looked up only
  for the top-ranked matching profiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.shifts import SHIFTS
from shiftledger.functions.text import EVENT_BASE_URL, strip_event_links, words
from shiftledger.operators.skew import block_join, build_lookup_table
from shiftledger.operators.timelog import log_entries, with_entry_row_numbers
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.workspace import materialize_as_parquet

MATCHES, MIN_SIMILARITY = 3, 0.5

_ENTRY_KEY = [*SHIFT_KEY, "row_no"]

# Approximate number of postings for a single word that one task holds.
_POSTINGS_PER_BLOCK = 256

# Each plant gets one hash bucket per this many distinct word sets.
_WORDINGS_PER_SHELF = 5_000

# Tolerance that stops floating-point error from inflating the minimum overlap.
_EPSILON = 1e-9


def similar_past_issues(
    time_log: DataFrame,
    plant_lines: DataFrame,
    matches: int = MATCHES,
    min_similarity: float = MIN_SIMILARITY,
    event_url: str = EVENT_BASE_URL,
) -> DataFrame:
    """Return up to ``matches`` similar earlier entries, with their comments, for each log entry.

    Only lines in ``plant_lines`` are included. Matches are ranked by similarity, then latest shift,
    then line and row. Event URLs are ignored, and an entry without words matches nothing.
    """
    if matches < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "ask for at least one match, and a similarity above 0 and up to 1"
        )
    comment_words = F.sort_array(
        words(F.lower(strip_event_links("combined_comments", event_url)))
    )
    entries = materialize_as_parquet(
        with_entry_row_numbers(log_entries(time_log))
        .join(plant_lines, "line")
        .select(
            "plant_id", *_ENTRY_KEY, "combined_comments", comment_words.alias("words")
        )
        .withColumn(
            "shift_no", F.unix_date("shift_date") * len(SHIFTS) + F.col("shift")
        )
        .withColumn("wording", _digest("plant_id", "words")),
        "worded-entries",
    ).filter(F.size("words") > 0)

    profiles = materialize_as_parquet(_build_profiles(entries), "profiles")
    top_entries = materialize_as_parquet(
        _best(entries, ["wording", "shift_no"], ["line", "row_no"], matches)
        .join(profiles.select("wording", "profile"), "wording")
        .select("wording", "profile", "shift_no", *_ENTRY_KEY, "position"),
        "leading-entries",
    )
    candidates = _match_by_wording(top_entries, matches).unionByName(
        _match_by_profile(top_entries, profiles, matches, min_similarity)
    )
    # An exact match can also be found via its profile with a lower score, so keep the maximum.
    deduplicated = (
        candidates.repartition("wording", "shift_no")
        .groupBy("wording", "shift_no", "match")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = _best(
        deduplicated, ["wording", "shift_no"], _ranking_order(), matches
    )

    comments = entries.select(
        _match_struct().alias("match"), F.col("combined_comments").alias("comments")
    )
    query_entries = entries.select("wording", "shift_no", "plant_id", *_ENTRY_KEY)
    return query_entries.join(
        top_matches.join(comments, "match"), ["wording", "shift_no"]
    ).select(
        "plant_id",
        *_ENTRY_KEY,
        "position",
        *(F.col("match")[name].alias(f"match_{name}") for name in _ENTRY_KEY),
        "similarity",
        F.col("comments").alias("match_comments"),
    )


def _digest(*parts: str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*parts))))


def _match_struct() -> Column:
    """Build the struct that identifies a candidate entry. Its ascending order breaks score ties."""
    return F.struct((-F.col("shift_no")).alias("age"), *_ENTRY_KEY)


def _ranking_order() -> list[Column]:
    return [F.desc("similarity"), F.col("match")]


def _best(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, including ties, with their rank as ``position``.

    Spark applies the rank limit within each task before the shuffle.
    """
    position = F.rank().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def _build_profiles(entries: DataFrame) -> DataFrame:
    """Return each ``wording`` with its ``size``, ``shared`` words (rarest first) and ``profile``.

    Words are encoded as numeric IDs. The first ``rare`` of them have at most one block of postings
    and are hashed into the plant's buckets, whose count is ``shelves``.
    """
    # Numeric IDs are much smaller than digests, but are nondeterministic until materialized.
    surrogate_id = F.monotonically_increasing_id()
    distinct_texts = entries.select(
        "plant_id", F.array_join("words", " ").alias("words")
    ).distinct()
    word_sets = materialize_as_parquet(
        distinct_texts.withColumn("number", surrogate_id), "wordings"
    )
    word_sets = word_sets.withColumn("words", F.split("words", " "))
    occurrences = word_sets.select(
        "plant_id", "number", F.explode("words").alias("word")
    )
    frequencies = occurrences.groupBy("plant_id", "word").agg(
        F.count("*").alias("wordings")
    )
    vocabulary = materialize_as_parquet(
        frequencies.filter("wordings > 1").withColumn("word_no", surrogate_id),
        "shared-words",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("wordings", "word_no")))
    shared_words = (
        occurrences.join(vocabulary, ["plant_id", "word"])
        .repartition("number")
        .groupBy("number")
        .agg(
            rarest_first["word_no"].alias("shared"),
            F.count_if(F.col("wordings") <= _POSTINGS_PER_BLOCK)
            .cast("int")
            .alias("rare"),
        )
    )
    num_buckets = F.ceil(F.count("*") / _WORDINGS_PER_SHELF).alias("shelves")
    return (
        word_sets.select(
            "plant_id",
            "number",
            _digest("plant_id", "words").alias("wording"),
            F.size("words").alias("size"),
        )
        .join(build_lookup_table(word_sets, ["plant_id"], num_buckets), "plant_id")
        .join(shared_words, "number", "left")
        .withColumn("profile", _digest("plant_id", "size", "shared"))
        .drop("number")
    )


def _get_running_latest_entries(
    top_entries: DataFrame, key: str, matches: int
) -> DataFrame:
    """Return the ``latest`` entries per ``key`` as of each shift in which it occurs, inclusive.

    Window partitions hold only a few rows per shift, so the number of shifts bounds their size.
    """
    oldest_first = Window.partitionBy(key).orderBy(F.desc("match"))
    latest = F.collect_list("match").over(oldest_first.rowsBetween(1 - matches, 0))
    return (
        _best(
            top_entries.withColumn("match", _match_struct()),
            [key, "shift_no"],
            ["match"],
            matches,
        )
        .withColumn("latest", latest)
        .filter("position = 1")
        .select(key, "shift_no", "latest")
    )


def _match_by_wording(top_entries: DataFrame, matches: int) -> DataFrame:
    """Return the latest exact matches from earlier shifts for each word set and shift."""
    previous_entries = F.lag("latest").over(
        Window.partitionBy("wording").orderBy("shift_no")
    )
    return (
        _get_running_latest_entries(
            top_entries.repartition("wording"), "wording", matches
        )
        .withColumn("latest", previous_entries)
        .selectExpr(
            "wording", "shift_no", "explode(latest) AS match", "1D AS similarity"
        )
    )


def _match_by_profile(
    top_entries: DataFrame, profiles: DataFrame, matches: int, min_similarity: float
) -> DataFrame:
    """Return the top earlier entries for each word set and shift, ranked by profile similarity."""
    history = materialize_as_parquet(
        _get_running_latest_entries(top_entries, "profile", matches), "profile-history"
    )
    profile_shifts = history.groupBy("profile").agg(
        F.collect_list("shift_no").alias("shifts")
    )
    matchable_profiles = (
        profiles.filter(F.isnotnull("shared"))
        .drop("wording")
        .dropDuplicates(["profile"])
    )
    search_profiles = materialize_as_parquet(
        matchable_profiles.join(profile_shifts, "profile"), "searched-profiles"
    )

    partner_shift = F.array_max(
        F.filter("partner_shifts", lambda shift_no: shift_no < F.col("shift_no"))
    )
    similar_profiles = (
        _find_similar_profiles(search_profiles, min_similarity)
        .withColumn("shift_no", F.explode("shifts"))
        .select(
            "profile",
            "shift_no",
            "similarity",
            "partner",
            partner_shift.alias("partner_shift"),
        )
        .filter(F.isnotnull("partner_shift"))
    )
    query_key = ["profile", "shift_no"]
    candidates = (
        _best(
            similar_profiles,
            query_key,
            [F.desc("similarity"), F.desc("partner_shift")],
            matches,
        )
        .join(
            history.toDF("partner", "partner_shift", "latest"),
            ["partner", "partner_shift"],
        )
        .select(*query_key, "similarity", F.explode("latest").alias("match"))
    )
    return (
        top_entries.filter("position = 1")
        .select("wording", *query_key)
        .join(_best(candidates, query_key, _ranking_order(), matches), query_key)
        .select("wording", "shift_no", "match", "similarity")
    )


def _find_similar_profiles(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each profile with every similar ``partner`` used earlier, including the profile itself."""
    size = F.col("size")
    shared = F.col("shared")
    common = F.col("common")
    min_overlap = F.ceil(size * min_similarity - _EPSILON).cast("int")
    prefix = F.slice(shared, 1, F.greatest(F.size(shared) - min_overlap + 1, F.lit(0)))

    def jaccard(overlap: Column) -> Column:
        return overlap / (size + F.col("partner_size") - overlap)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        upper_bound = jaccard(F.least("words_left", "partner_words_left"))
        return (
            pairs.filter(
                F.expr("partner_first_shift < last_shift")
                & (upper_bound >= min_similarity)
            )
            .withColumn(
                "common",
                F.explode(F.array(F.array_intersect(shared, "partner_shared"))),
            )
            .withColumn("similarity", jaccard(F.size(common)))
            .filter(
                (common[0] == F.col("word")) & (F.col("similarity") >= min_similarity)
            )
            .selectExpr(
                "profile",
                "shifts",
                "similarity",
                "partner_profile AS partner",
                "partner_shifts",
            )
        )

    rare_word_matches = verify_pairs(_generate_rare_word_pairs(profiles, prefix))
    return rare_word_matches.union(
        verify_pairs(_generate_common_word_pairs(profiles, prefix))
    )


def _posting_columns(column_prefix: str = "") -> list[Column]:
    """Return the posting columns for the word at index ``place``, prefixed for one join side."""
    columns = {
        name: F.col(name) for name in ("profile", "size", "shared", "shifts")
    } | {
        "words_left": F.size("shared") - F.col("place"),
        "first_shift": F.array_min("shifts"),
        "last_shift": F.array_max("shifts"),
    }
    return [column.alias(column_prefix + name) for name, column in columns.items()]


def _generate_rare_word_pairs(profiles: DataFrame, prefix: Column) -> DataFrame:
    """Generate all posting pairs for each rare ``word``, within its hash bucket's partition."""

    def hash_bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), "shelves")

    buckets = F.array_distinct(
        F.transform(F.slice(prefix, 1, F.col("rare")), hash_bucket)
    )
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inverted_index = (
        profiles.withColumn("shelf", F.explode(buckets))
        .repartition(num_partitions, "plant_id", "shelf")
        .select("*", F.posexplode(prefix).alias("place", "word"))
        .filter(
            (F.col("place") < F.col("rare"))
            & (hash_bucket(F.col("word")) == F.col("shelf"))
        )
        .groupBy("plant_id", "shelf", "word")
        .agg(F.collect_list(F.struct(*_posting_columns())).alias("postings"))
    )
    partner_columns = [
        f"partner_{name}"
        for name in inverted_index.schema["postings"].dataType.elementType.names
    ]
    return inverted_index.select("*", F.inline("postings")).select(
        "*", F.inline("postings").alias(*partner_columns)
    )


def _generate_common_word_pairs(profiles: DataFrame, prefix: Column) -> DataFrame:
    """Generate all posting pairs for each frequent ``word``, using a block join to handle skew."""
    postings = profiles.select("*", F.posexplode(prefix).alias("place", "word"))
    postings = postings.filter("place >= rare")
    partner_postings, query_postings = (
        postings.select("word", *_posting_columns(side)) for side in ("partner_", "")
    )
    return block_join(partner_postings, query_postings, ["word"], _POSTINGS_PER_BLOCK)
