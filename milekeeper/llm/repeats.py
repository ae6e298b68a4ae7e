"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is any `length` consecutive bytes of a document. Its *anchor* (minimizer) is the position
of its 16-byte substring with the smallest hash. The anchor depends only on the window's content, so
equal windows have equal anchors, and sorting only the suffixes that start at anchors groups all
equal windows. Each suffix is shuffled with the bytes its windows cover on either side of the
anchor. For 50-byte windows this yields one suffix per 18 bytes without missing any duplicates.

Suffixes are range-partitioned by prefix into balanced buckets using sampled splitters. Keys are
salted with a hash of the suffix's location to avoid skew, so a passage found in a third of all
documents is spread over many buckets. Each bucket is sorted with multikey quicksort. Suffixes at
either end of a bucket may have duplicates in other buckets, so their windows are compared again
across bucket boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from milekeeper.llm import packets
from milekeeper.llm.corpus import deduplicate_by_key, workspace
from milekeeper.llm.packets import Columns, Inbox, Packet, take_rows
from milekeeper.llm.suffix_sort import longest_shared_prefixes, multikey_quicksort
from milekeeper.llm.words import (
    HASH_MULTIPLIERS,
    sliding_uint64_view,
    concat_text_bytes,
    pair_hashes,
    run_starts,
    slice_text_batches,
)
from milekeeper.operators.ranks import with_position
from milekeeper.operators.reshape import union_all
from milekeeper.operators.sizes import broadcast_if_small
from milekeeper.sources.scratch import stage

_PREFIX_BYTES = 16
_SORT_KEY_DTYPE = f"S{_PREFIX_BYTES + 8}"
_MAX_LENGTH = 255
_SAMPLES_PER_BUCKET = 32

# Sort a large corpus in at least three passes, each over a range of buckets, to keep the on-disk
# shuffle smaller than the corpus. The maximum limits the number of splitters held by each task.
_MIN_PASSES = 3
_MIN_BUCKETS_PER_PASS = 16
_MAX_BUCKETS_PER_PASS = 2**18

_SLICE_BYTES = 5 * 2**20
_WINDOWS_PER_STEP = 2**15
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame, length: int = 50, bucket_size: int = 125_000
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the sorted, merged `removed` byte spans (`end` exclusive) and the
    `kept` bytes. `kept` is binary because a span may split a UTF-8 character. Duplicates are
    detected on the original input, and repeats within a single document are retained.
    `bucket_size` is the target number of suffixes sorted per task.

    Documents are first deduplicated as described in `corpus`, so duplicate rows do not match each
    other. Nothing is removed from null texts or texts shorter than `length`. Long texts are not
    truncated. Empty input produces an empty result.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    with workspace(docs.sparkSession) as persist_result:
        spans = broadcast_if_small(find_repeated_spans(docs, length, bucket_size))
        return persist_result(
            docs.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)
        )


def find_repeated_spans(docs: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Return `doc_id` and the `removed` spans of each document that contains duplicate text.

    Input documents must be unique and non-null.
    """
    if not _PREFIX_BYTES <= length <= _MAX_LENGTH:
        raise ValueError(
            f"length must be from {_PREFIX_BYTES} to {_MAX_LENGTH}, not {length}"
        )
    with workspace(docs.sparkSession) as persist_result:
        splitters, n_buckets = _sample_range_boundaries(docs, length, bucket_size)
        buckets_per_pass = min(
            max(math.ceil(n_buckets / _MIN_PASSES), _MIN_BUCKETS_PER_PASS),
            _MAX_BUCKETS_PER_PASS,
        )
        n_tasks = min(buckets_per_pass, n_buckets)
        pass_results = []
        for start in range(0, n_buckets, buckets_per_pass):
            bounds = splitters.filter(
                col("bucket").between(start, start + buckets_per_pass)
            ).collect()
            keys = np.array(
                [b""] * (start == 0) + sorted(bytes(row.key) for row in bounds),
                _SORT_KEY_DTYPE,
            )
            suffixes = packets.map_to_packets(
                docs, partial(_partition_suffixes, length, keys, buckets_per_pass)
            )
            pass_results.append(
                stage(
                    packets.shuffle_and_reduce(
                        n_tasks, partial(_sort_bucket, length, n_tasks), suffixes
                    )
                )
            )

        results = union_all(pass_results)
        boundary_spans = packets.shuffle_and_reduce(
            n_tasks,
            _resolve_boundary_windows,
            packets.filter_by_kind(results, "boundary"),
        )
        spans = packets.filter_by_kind(results, "spans").unionByName(
            stage(boundary_spans)
        )
        spans_by_doc = (
            packets.packets_to_rows(spans, "doc_id long, start long, end long")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end")).alias("removed"))
        )
        schema = "doc_id long, removed array<struct<start: long, end: long>>"
        return persist_result(spans_by_doc.mapInArrow(_merge_by_document, schema))


def _sample_range_boundaries(
    docs: DataFrame, length: int, bucket_size: int
) -> tuple[DataFrame, int]:
    """Return the lower-bound `key` of each `bucket` after bucket 0, and the number of buckets."""
    per_bucket = min(_SAMPLES_PER_BUCKET, bucket_size)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            data, suffixes = _extract_anchored_suffixes(batch, length)
            hashes = pair_hashes(
                suffixes["position"].view(np.uint64), suffixes["doc_id"].view(np.uint64)
            )
            keys = _build_sort_keys(
                data, take_rows(suffixes, hashes % (bucket_size // per_bucket) == 0)
            )
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    ranked_keys, n_samples = with_position(
        stage(docs.mapInArrow(sample_keys, "key binary")), "key"
    )
    boundary_keys = ranked_keys.filter(f"position % {per_bucket} = 0")
    splitters = stage(
        boundary_keys.selectExpr(f"position div {per_bucket} AS bucket", "key")
    )
    return splitters, n_samples // per_bucket + 1


def _extract_anchored_suffixes(
    batch: pa.RecordBatch, length: int
) -> tuple[np.ndarray, Columns]:
    """Return the batch's byte buffer and its anchors, each with the extent of its windows.

    `at` is the anchor's offset in the buffer, and `position` is its offset in the document.
    """
    text_bytes, offsets = concat_text_bytes(batch["text"])
    data = bytes(length) + text_bytes + bytes(length)
    offsets = offsets + length
    start_chunks, anchor_chunks = [], []
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        anchor = _find_window_anchors(
            data[offset : offset + _WINDOWS_PER_STEP + length - 1], length
        )
        changes = np.flatnonzero(run_starts(anchor))
        start_chunks.append(offset + changes)
        anchor_chunks.append(offset + anchor[changes].astype(np.int64))

    start = np.concatenate(start_chunks)
    anchor = np.concatenate(anchor_chunks)
    end = np.r_[start[1:] - 1 + length, len(data)]
    doc_idx = (np.searchsorted(offsets, anchor, "right") - 1).clip(0, len(batch) - 1)
    start = np.maximum(start, offsets[doc_idx])
    end = np.minimum(end, offsets[doc_idx + 1])
    suffixes = {
        "at": anchor,
        "doc_id": batch["doc_id"].to_numpy()[doc_idx],
        "position": anchor - offsets[doc_idx],
        "before": (anchor - start).astype(np.uint8),
        "after": (end - anchor).astype(np.uint8),
    }
    return np.frombuffer(data, np.uint8), take_rows(suffixes, end - start >= length)


def _find_window_anchors(data: bytes, length: int) -> np.ndarray:
    """Find each window's anchor with a sliding minimum over packed (hash, position) values."""
    halves = sliding_uint64_view(data).copy()
    min_hashes = halves[:-8] * HASH_MULTIPLIERS[0] + halves[8:] * HASH_MULTIPLIERS[1]
    min_hashes = min_hashes >> 32 << 32 | np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = length - _PREFIX_BYTES + 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        n_covered += shift
    return min_hashes.astype(np.uint32)


def _build_sort_keys(data: np.ndarray, suffixes: Columns) -> np.ndarray:
    """Build keys from each suffix's prefix, salted with a hash of its document and 1 KiB block."""
    salt = pair_hashes(
        suffixes["doc_id"].view(np.uint64), suffixes["position"].view(np.uint64) >> 10
    )
    prefixes = sliding_window_view(data, _PREFIX_BYTES)[suffixes["at"]]
    return (
        np.hstack([prefixes, salt.view(np.uint8).reshape(-1, 8)])
        .view(_SORT_KEY_DTYPE)
        .ravel()
    )


def _partition_suffixes(
    length: int, splitters: np.ndarray, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    """Route each suffix in this pass's range to its bucket, zeroing bytes outside its windows."""
    max_before = length - _PREFIX_BYTES
    before_masks = np.arange(max_before, 0, -1) <= np.arange(max_before + 1)[:, None]
    after_masks = np.arange(length) < np.arange(length + 1)[:, None]
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        data, suffixes = _extract_anchored_suffixes(batch, length)
        bucket = (
            np.searchsorted(splitters, _build_sort_keys(data, suffixes), "right") - 1
        )
        in_range = np.flatnonzero((bucket >= 0) & (bucket < buckets))
        suffixes = take_rows(suffixes, in_range)
        context = sliding_window_view(data, max_before + length)[
            suffixes.pop("at") - max_before
        ]
        context[:, :max_before] *= before_masks[suffixes["before"]]
        context[:, max_before:] *= after_masks[suffixes["after"]]
        yield from packets.scatter(
            bucket[in_range], "suffixes", context=context, **suffixes
        )


def _sort_bucket(
    length: int, shards: int, bucket: int, inbox: Inbox
) -> Iterator[Packet]:
    """Sort one bucket and emit its duplicate spans and unresolved boundary windows."""
    max_before = length - _PREFIX_BYTES
    suffixes = _sort_candidate_suffixes(inbox["suffixes"], max_before)
    doc_id = suffixes["doc_id"]
    position = suffixes["position"]

    # Group suffixes with identical context and compare each group once, using its smallest doc_id.
    group_starts = np.flatnonzero(suffixes["starts_group"])
    group_idx = np.cumsum(suffixes["starts_group"]) - 1
    groups = take_rows(suffixes, group_starts)
    min_doc_id = np.minimum.reduceat(doc_id, group_starts)
    is_duplicate = doc_id > min_doc_id[group_idx]
    lcp_lengths = longest_shared_prefixes(groups["context"][:, max_before:])
    boundary_idx = np.flatnonzero(suffixes["on_boundary"] & ~is_duplicate)

    # All windows of a suffix overlap at its anchor, so its duplicate windows form a single span.
    remove_before, remove_after = np.zeros((2, len(group_starts)), np.int64)
    unresolved = []
    for before in range(max_before + 1):
        after = length - before
        windows = groups["context"][:, max_before - before : max_before + after]
        is_unresolved = (groups["before"] >= before) & (groups["after"] >= after)
        candidates = np.flatnonzero(is_unresolved & (lcp_lengths >= after))
        duplicates = candidates[
            _has_earlier_duplicate(windows[candidates], min_doc_id[candidates])
        ]
        remove_before[duplicates] = before
        remove_after[duplicates] = np.maximum(remove_after[duplicates], after)
        is_unresolved[duplicates] = False
        unresolved_idx = boundary_idx[is_unresolved[group_idx[boundary_idx]]]
        unresolved.append(
            {
                "window": windows[group_idx[unresolved_idx]],
                "doc_id": doc_id[unresolved_idx],
                "start": position[unresolved_idx] - before,
            }
        )

    start = position - np.where(
        is_duplicate, suffixes["before"], remove_before[group_idx]
    )
    end = position + np.where(is_duplicate, suffixes["after"], remove_after[group_idx])
    has_span = end > start
    yield packets.make_packet(
        bucket,
        "spans",
        **_merge_spans(doc_id[has_span], start[has_span], end[has_span]),
    )

    unresolved = packets.concat_columns(unresolved)
    window_hashes = reduce(
        pair_hashes,
        unresolved["window"].T,
        np.zeros(len(unresolved["start"]), np.uint64),
    )
    yield from packets.scatter(window_hashes % shards, "boundary", **unresolved)


def _sort_candidate_suffixes(suffixes: Columns, max_before: int) -> Columns:
    """Sort the suffixes and drop those whose prefix is guaranteed to be unique."""
    context = suffixes["context"]
    order, starts_group = multikey_quicksort(
        np.column_stack(
            [
                context[:, max_before:],
                context[:, :max_before],
                suffixes["before"],
                suffixes["after"],
            ]
        )
    )
    prefix_id = np.cumsum(
        run_starts(
            context[order, max_before : max_before + _PREFIX_BYTES].view(np.uint64)
        )
    )
    on_boundary = (prefix_id == prefix_id[0]) | (prefix_id == prefix_id[-1])
    is_candidate = on_boundary | (np.bincount(prefix_id)[prefix_id] > 1)
    flags = {
        "starts_group": starts_group[is_candidate],
        "on_boundary": on_boundary[is_candidate],
    }
    return take_rows(suffixes, order[is_candidate]) | flags


def _resolve_boundary_windows(shard: int, inbox: Inbox) -> Iterator[Packet]:
    """Find duplicates among boundary windows that had no earlier match in their own bucket."""
    windows = inbox["boundary"]
    duplicates = take_rows(
        windows, _has_earlier_duplicate(windows["window"], windows["doc_id"])
    )
    end = duplicates["start"] + windows["window"].shape[1]
    yield packets.make_packet(
        shard, "spans", **_merge_spans(duplicates["doc_id"], duplicates["start"], end)
    )


def _has_earlier_duplicate(windows: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    order, starts_run = multikey_quicksort(windows)
    min_doc_id = np.empty_like(doc_id)
    min_per_run = np.minimum.reduceat(doc_id[order], np.flatnonzero(starts_run))
    min_doc_id[order] = min_per_run[np.cumsum(starts_run) - 1]
    return doc_id > min_doc_id


def _merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    """Merge overlapping or adjacent spans and return them sorted by document and start offset."""
    unique_ids, doc_idx = np.unique(doc_id, return_inverse=True)
    start = np.sort(doc_idx << 32 | start)
    end = np.sort(doc_idx << 32 | end)
    starts_span = np.r_[True, start[1:] > end[:-1]][: len(start)]
    start = start[starts_span]
    end = end[np.roll(starts_span, -1)]
    return {
        "doc_id": unique_ids[start >> 32],
        "start": start % 2**32,
        "end": end % 2**32,
    }


def _merge_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, end = (
            field.to_numpy() for field in batch["removed"].flatten().flatten()
        )
        row, start, end = _merge_spans(
            batch["removed"].value_parent_indices().to_numpy(), start, end
        ).values()
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        removed = pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(batch) + 1)), spans
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "removed": removed})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        removed = [spans or [] for spans in batch["removed"].to_pylist()]
        cleaned = []
        for text, spans in zip(texts, removed):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            cleaned.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, _SPANS_ARROW_TYPE),
                "kept": pa.array(cleaned, pa.binary()),
            }
        )
