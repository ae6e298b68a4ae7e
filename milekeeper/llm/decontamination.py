"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting",
2003. Each window of words is fingerprinted by the minimum hash of its word n-grams, so two texts
that share a full window share a fingerprint. Fingerprint matches are only candidates: each is
verified and extended by comparing the actual words, and kept if it covers at least one window.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    size,
    split,
    translate,
)

from milekeeper.llm.corpus import stage_for_join, texts, workspace
from milekeeper.operators.sizes import broadcast_if_small
from milekeeper.sources.scratch import stage, stage_with_metrics

# Words are sequences of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# The `mark` column packs an n-gram's hash into the high bits and its position into these low bits.
_POSITION_MASK = 2**30 - 1

# Windows in the same step reuse hashes, but the generated code must stay small enough to compile.
_WINDOWS_PER_STEP = 4
_WINDOWS_PER_CHUNK = 30 * _WINDOWS_PER_STEP


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item (`item_id`, `text`).

    A shorter item is treated as a single window. Matching is case-insensitive for A-Z. Returns
    `doc_id`, `n_words`, `hit_words` (sorted zero-based positions of matched words) and `item_ids`
    (sorted). The result is exact for any n-gram size `gram`, which only controls the trade-off
    between fingerprint count and false-positive candidates.

    Documents follow the document rules in `corpus` and are never truncated. Items without words
    match nothing, and duplicate items count once. An item with a null ID contributes to `hit_words`
    but not to `item_ids`. An empty benchmark yields no matches, and empty `docs` yields no rows.
    """
    if not 1 <= gram <= window:
        raise ValueError(f"gram must be from 1 to the window of {window}, not {gram}")
    with workspace(docs.sparkSession) as persist_result:
        docs = texts(docs)
        items_df = _fingerprint_benchmark(benchmark, window, gram)
        item_contexts_df, (window_sizes,) = stage_with_metrics(
            _extract_fingerprint_contexts(items_df, "item_id", gram),
            "collect_set(span)",
        )
        item_fingerprints_df = stage_for_join(
            item_contexts_df.selectExpr(
                f"mark & ~{_POSITION_MASK}L AS fingerprint"
            ).distinct()
        )

        seeds_df = stage(
            _find_shared_fingerprints(
                docs,
                item_fingerprints_df,
                sorted(window_sizes) or [window],
                window,
                gram,
            )
        )
        candidates_df = _tokenize_text(
            docs.join(stage_for_join(seeds_df.filter("size(marks) > 0")), "doc_id")
        )
        matches_df = (
            _extend_seed_matches(
                _extract_fingerprint_contexts(candidates_df, "doc_id", gram),
                item_contexts_df,
            )
            .groupBy("doc_id")
            .agg(
                collect_set("positions").alias("matches"),
                collect_set("item_id").alias("item_ids"),
            )
        )
        word_counts_df = seeds_df.select("doc_id", "n_words").distinct()
        return persist_result(
            word_counts_df.join(matches_df, "doc_id", "left").selectExpr(
                "doc_id",
                "bigint(n_words) AS n_words",
                "coalesce(sort_array(array_distinct(flatten(matches))), array()) AS hit_words",
                "coalesce(sort_array(item_ids), array()) AS item_ids",
            )
        )


def _tokenize_text(df: DataFrame) -> DataFrame:
    normalised_text = translate(
        coalesce("text", lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return df.withColumn("words", array_remove(split(normalised_text, " "), "")).drop(
        "text"
    )


def _winnow_fingerprints(df: DataFrame, window: int, gram: int) -> DataFrame:
    """Replace `words` with one row per fingerprint (`mark`) selected from windows of `span` words.

    Ties resolve to the leftmost n-gram, and `mark` values may repeat. Each text produces one row
    with `is_first` set, whose `mark` is null if the text is shorter than a window.

    Spark interprets lambdas but generates code for plain expressions, so each hash and minimum in a
    step is computed as a separate column.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    window_offsets = range(_WINDOWS_PER_STEP)
    ngrams_per_window = window - gram + 1

    def build_hash_expr(i: int) -> str:
        word_hashes = ", ".join(f"word{i + k} & inside{k}" for k in range(gram))
        return f"xxhash64(span, {word_hashes}) & ~{_POSITION_MASK}L | position + {i} AS mark{i}"

    def build_window_min_expr(i: int) -> str:
        next_hashes = ", ".join(
            f"if(span >= {gram + k}, mark{i + k}, NULL)"
            for k in range(1, ngrams_per_window)
        )
        return f"if({i} + span <= filled, least(mark{i}, {next_hashes or 'NULL'}), NULL) AS least{i}"

    # If `span` is smaller than the n-gram size, these bitmasks zero out the words beyond it.
    mask_exprs = [f"if(span > {k}, -1L, 0L) AS inside{k}" for k in range(gram)]
    changed_minima = ", ".join(
        f"nullif(least{i}, least{i - 1})" for i in window_offsets[1:]
    )
    return (
        _explode_window_steps(df, passthrough_cols, window)
        .selectExpr("*", *mask_exprs)
        .selectExpr(
            *passthrough_cols,
            "position",
            "filled",
            *map(build_hash_expr, range(len(window_offsets) + ngrams_per_window - 1)),
        )
        .selectExpr(
            *passthrough_cols, "position", *map(build_window_min_expr, window_offsets)
        )
        .selectExpr(
            *passthrough_cols,
            "position",
            f"posexplode(array(least0, {changed_minima})) AS (nth, mark)",
        )
        .selectExpr(*passthrough_cols, "position + nth = 0 AS is_first", "mark")
        .filter("is_first OR mark IS NOT NULL")
    )


def _explode_window_steps(
    df: DataFrame, passthrough_cols: list[str], window: int
) -> DataFrame:
    """Emit one row per group of windows, with its `position` and word hashes `word0`, `word1`, ...

    Only the first `filled` hashes come from the text; the rest are padding. The text is first split
    into overlapping chunks to avoid copying an entire long document into each row.
    """
    chunks_expr = f"""posexplode(transform(
        sequence(0, greatest(size(words) - span, 0), {_WINDOWS_PER_CHUNK}),
        start -> transform(
            slice(words, start + 1, {_WINDOWS_PER_CHUNK + window - 1}),
            word -> xxhash64(word)))) AS (nth, piece)"""
    steps_expr = f"explode(sequence(0, greatest(size(piece) - span, 0), {_WINDOWS_PER_STEP})) AS step"
    words_per_step = _WINDOWS_PER_STEP + window - 1
    return (
        df.selectExpr(*passthrough_cols, chunks_expr)
        .selectExpr("*", steps_expr)
        .selectExpr(
            *passthrough_cols,
            f"nth * {_WINDOWS_PER_CHUNK} + step AS position",
            "size(piece) - step AS filled",
            *(
                f"coalesce(get(piece, step + {i}), 0L) AS word{i}"
                for i in range(words_per_step)
            ),
        )
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return `item_id`, `words`, window size `span` and distinct `marks` per item that has words."""
    items_df = stage(
        _tokenize_text(benchmark.select("item_id", "text")).selectExpr(
            "*",
            f"least(size(words), {window}) AS span",
            "monotonically_increasing_id() AS item",
        )
    )
    fingerprints_df = _winnow_fingerprints(
        items_df.filter("span > 0").drop("item_id"), window, gram
    )
    return items_df.join(
        fingerprints_df.groupBy("item").agg(collect_set("mark").alias("marks")), "item"
    )


def _find_shared_fingerprints(
    docs: DataFrame,
    item_fingerprints_df: DataFrame,
    window_sizes: list[int],
    window: int,
    gram: int,
) -> DataFrame:
    """Return `n_words` and the `marks` shared with the benchmark, per document and window size."""
    tokenized_df = _tokenize_text(docs).select(
        "*", size("words").alias("n_words"), explode(lit(window_sizes)).alias("span")
    )
    # Keep each document's first row even if unmatched, to preserve its word count.
    return (
        _winnow_fingerprints(tokenized_df, window, gram)
        .join(
            item_fingerprints_df,
            expr(f"mark & ~{_POSITION_MASK}L = fingerprint"),
            "left",
        )
        .filter("fingerprint IS NOT NULL OR is_first")
        .groupBy("doc_id", "n_words", "span")
        .agg(expr("collect_set(mark) FILTER (WHERE fingerprint IS NOT NULL) AS marks"))
    )


def _extract_fingerprint_contexts(df: DataFrame, key: str, gram: int) -> DataFrame:
    """Emit one row per `mark` with its n-gram and enough context on each side to fill a window."""
    ngram_size = f"least(span, {gram})"
    position = f"int(mark & {_POSITION_MASK})"
    left_context_size = f"least(span - {ngram_size}, {position})"
    return df.selectExpr(
        key,
        "span",
        f"""inline(transform(marks, mark -> struct(
            mark AS mark,
            slice(words, {position} + 1, {ngram_size}) AS gram,
            reverse(slice(words, {position} + 1 - {left_context_size}, {left_context_size})) AS behind,
            slice(words, {position} + 1 + {ngram_size}, span - {ngram_size}) AS ahead)))""",
    )


def _extend_seed_matches(
    doc_contexts_df: DataFrame, item_contexts_df: DataFrame
) -> DataFrame:
    """Return `doc_id`, `item_id` and word `positions` for seeds that extend to a full window."""
    items_df = item_contexts_df.selectExpr(
        "item_id", "span", "gram", "behind AS item_behind", "ahead AS item_ahead"
    )
    match_flags_template = "zip_with({0}, item_{0}, (a, b) -> a <=> b) || array(false)"
    left_match_length, right_match_length = (
        f"int(array_position({match_flags_template.format(side)}, false)) - 1"
        for side in ("behind", "ahead")
    )
    return (
        doc_contexts_df.join(broadcast_if_small(items_df), ["span", "gram"])
        .withColumn(
            "first", expr(f"int(mark & {_POSITION_MASK}) - ({left_match_length})")
        )
        .withColumn(
            "last",
            expr(
                f"int(mark & {_POSITION_MASK}) + size(gram) - 1 + ({right_match_length})"
            ),
        )
        .filter("last - first + 1 >= span")
        .selectExpr("doc_id", "item_id", "sequence(first, last) AS positions")
    )
