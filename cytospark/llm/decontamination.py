"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each benchmark item is split into windows of consecutive words, and each window is a set of short
shingles. A document that contains a window contains all of its shingles, so the join only needs a
one-shingle prefix: the rarest in the corpus. That shingle's offset gives the window's candidate
position, which is checked against the document bounds and verified by an exact word comparison.
Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import (
    materialise_with_metrics,
    materialise_as_parquet,
)
from cytospark.execution.joins import Lookup
from cytospark.llm.documents import (
    ascii_lower,
    join_by_id,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
    exclude_ids,
)
from cytospark.llm.screening import add_prefilter_flag

SHINGLE_WORDS = 3

# Any non-alphanumeric ASCII character. Java matches an explicit list much faster than ranges.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for items ``(item_id, text)``.

    A word is a hit if it is part of a match of ``window_words`` consecutive words of an item, or of
    an entire shorter item. ``item_ids`` lists the matched items. A document is contaminated if it
    has any hits and they make up at least ``min_hit_ratio`` of its words. Matching ignores ASCII
    case and punctuation. Null and empty texts have no words. Items with a null id produce hits but
    are not listed. Documents with a null id are dropped, and duplicate ids resolve to the
    lexicographically greatest text.
    """
    texts = select_texts(deduplicate_by_id(docs))
    windows, metrics = materialise_with_metrics(
        _build_benchmark_windows(benchmark, window_words),
        widths=F.collect_set(_shingle_width()),
    )
    shingles = _explode_document_shingles(texts, metrics["widths"] or [SHINGLE_WORDS])
    prefixes = Lookup.of(_select_window_prefixes(windows, shingles))
    candidates = materialise_as_parquet(
        _candidates(shingles, prefixes.frame, window_words), "candidates"
    )
    occurrences = materialise_as_parquet(
        _find_occurrences(candidates, prefixes, window_words), "occurrences"
    )

    matched_items = (
        Lookup.of(windows.select("window", "item_id"))
        .join_to(occurrences.select("doc_id", "window"), ["window"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    word_counts = candidates.filter("is_first").select(
        "doc_id", F.col("n_words").cast("bigint")
    )
    threshold = Fraction(min_hit_ratio).limit_denominator()
    n_hit = F.coalesce("n_hit", F.lit(0))
    meets_threshold = threshold.denominator * n_hit >= threshold.numerator * F.col(
        "n_words"
    )
    return join_by_id(
        join_by_id(word_counts, _count_hit_words(occurrences)), matched_items
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_contamination``."""
    unique_docs = deduplicate_by_id(docs)
    contamination = find_contamination(
        unique_docs, benchmark, window_words, min_hit_ratio
    )
    return exclude_ids(unique_docs, contamination.filter("contaminated"))


def _tokenize_words() -> Column:
    return F.array_remove(F.split(ascii_lower(text_or_empty()), _SEPARATOR), "").alias(
        "words"
    )


def _shingle_width() -> Column:
    return F.least(F.size("words"), F.lit(SHINGLE_WORDS))


def _shingle_hash_at(position_col: str, width: int) -> Column:
    """Hash ``width`` words, or fewer at the end of the text, since ``xxhash64`` ignores nulls."""
    return F.xxhash64(*(F.get("words", F.col(position_col) + i) for i in range(width)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(item_id, words, window)``, where ``window`` is a digest of the words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    return (
        benchmark.select("item_id", _tokenize_words())
        .select("*", F.explode(starts).alias("start"))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("window", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    )


def _explode_document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and shingle width, keeping texts that have no words.

    Rows reference their document's ``words`` array without copying it, provided they are filtered
    within the same stage.
    """
    tokens = texts.select("doc_id", _tokenize_words()).select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = F.array(*(_shingle_hash_at("position", width) for width in sorted(widths)))
    shingles = tokens.select("*", F.posexplode(hashes).alias("width_number", "shingle"))
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (F.col("width_number") == 0)
    return shingles.withColumn("is_first", is_first)


def _prefilter_shingles(shingles: DataFrame, target_shingles: DataFrame) -> DataFrame:
    return add_prefilter_flag(shingles, target_shingles, F.col("shingle"))


def _select_window_prefixes(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each distinct window with its rarest shingle and that shingle's ``offset``."""
    offsets = F.sequence(F.lit(0), F.size("words") - _shingle_width())
    window_shingles = windows.select(
        "window", "words", F.explode(offsets).alias("offset")
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle_hash_at("offset", SHINGLE_WORDS)
    )
    frequencies = (
        _prefilter_shingles(shingles, window_shingles)
        .filter("may_match")
        .groupBy("shingle")
        .count()
    )
    frequency_key = F.struct(
        F.coalesce("count", F.lit(0)), "shingle", "offset", "words"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(frequency_key).alias("rarest"))
        .select("window", "rarest.shingle", "rarest.offset", "rarest.words")
    )


def _context_start(window_words: int) -> Column:
    return F.greatest(F.lit(0), F.col("position") - window_words + 1)


def _candidates(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return possible prefix matches with their context words, plus each document's first row."""
    context = F.slice("words", _context_start(window_words) + 1, 2 * window_words - 1)
    return (
        _prefilter_shingles(shingles, prefixes)
        .filter("may_match OR is_first")
        .withColumns(
            {"n_words": F.size("words"), "context": F.when(F.col("may_match"), context)}
        )
        .select("doc_id", "n_words", "is_first", "position", "shingle", "context")
    )


def _find_occurrences(
    candidates: DataFrame, prefixes: Lookup, window_words: int
) -> DataFrame:
    """Return ``(doc_id, window, start, end)`` for every exact match of a window in a document."""
    start = F.col("position") - F.col("offset")
    end = start + F.size("words")
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    passage = F.slice(
        "context", start - _context_start(window_words) + 1, F.size("words")
    )
    return (
        prefixes.join_to(candidates.filter(F.isnotnull("context")), ["shingle"])
        .filter(F.when(in_bounds, passage) == F.col("words"))
        .select("doc_id", "window", start.alias("start"), end.alias("end"))
    )


def _count_hit_words(occurrences: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_hit)``, counting words in overlapping occurrences only once."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = F.greatest(F.lit(0), F.col("end") - F.greatest("start", prev_max_end))
    with_new_hits = occurrences.withColumn("fresh", new_hits)
    return with_new_hits.groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
