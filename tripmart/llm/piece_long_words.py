"""Array-based lattice for words too long for a bitmask, such as horizontal rules and indentation.

It uses the same explode, join and group-by as `piece_lattice`. A word's edges are an array of
length-to-edge maps indexed by start position, and its cuts are an array of boundary positions.
Updating an array requires a copy, so aggregations proceed in strides that each use a short array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import between, code_points, collection_literal, let
from tripmart.llm.piece_model import PieceModel

_STRIDE = 64

# An edge stores the piece id in these low bits and the piece rank above them.
_ID_BITS = 31

# Number of already merged pieces to reprocess with a stride on each successive attempt.
_BACKTRACK_SIZES = [2 * 4**attempt for attempt in range(15)]


def segment(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Segment distinct words, given `word`, `size` and `tags`. Return `word`, `ids` and `tags`."""

    def build_windows(chars: Column) -> Column:
        def build_window(start: Column) -> Column:
            lookahead = between(chars, start, start + model.longest_piece)
            # Attach the word to its first window only; copying it to all would take quadratic space.
            word_info = F.when(start == 0, F.struct("word", "size", "tags"))
            return F.struct(
                start.alias("start"), lookahead.alias("ahead"), word_info.alias("owner")
            )

        return F.transform(F.sequence(F.lit(0), F.col("size") - 1), build_window)

    substrings = (
        words.withColumn("key", F.unhex(F.sha2("word", 256)))
        .select("key", F.inline(let(code_points(F.col("word")), build_windows)))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("ahead"))))
        .withColumn("piece", F.substring("ahead", 1, F.col("length")))
    )
    matched = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    edge = F.coalesce(
        F.shiftleft("rank", _ID_BITS) + F.col("id"), F.lit(model.unknown_id)
    )
    word_info = F.first("owner", ignorenulls=True).alias("owner")
    edges_by_start = matched.groupBy("key", "start").agg(
        F.collect_list(F.struct("length", edge)).alias("leaving"), word_info
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("start", "leaving")))
    edges = F.transform(
        sorted_entries, lambda entry: F.map_from_entries(entry["leaving"])
    )
    lattices = (
        edges_by_start.groupBy("key")
        .agg(edges.alias("edges"), word_info)
        .select("owner.*", "edges")
    )

    cuts = _bpe_boundaries() if model.is_bpe else _viterbi_boundaries(model)
    ids = let(
        code_points(F.col("word")),
        lambda chars: let(cuts, lambda path: _token_ids(path, chars, model)),
    )
    return lattices.select("word", ids.alias("ids"), "tags")


def ids_with_byte_fallback(
    piece_id: Column, character: Column, model: PieceModel
) -> Column:
    """Return the token ids for one piece, falling back to UTF-8 bytes for an unknown character."""
    octets = F.regexp_extract_all(F.hex(character.cast("binary")), F.lit(".."), 0)
    byte_ids = F.transform(
        octets, lambda octet: F.conv(octet, 16, 10).cast("int") + model.first_byte_id
    )
    return F.when(piece_id == model.unknown_id, byte_ids).otherwise(F.array(piece_id))


def _edge(start: Column, end: Column) -> Column:
    return F.try_element_at(F.get("edges", start), end - start)


def _piece_id(start: Column, end: Column) -> Column:
    return _edge(start, end).bitwiseAND((1 << _ID_BITS) - 1).cast("int")


def _fold_strides(
    initial: Column, process_stride: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold `process_stride(state, start, end)` over the word's strides, starting from `[initial]`."""
    size = F.col("size")
    return F.aggregate(
        F.sequence(F.lit(0), size - 1, F.lit(_STRIDE)),
        F.array(initial),
        lambda state, start: process_stride(
            state, start, F.least(start + _STRIDE, size)
        ),
    )


def _bpe_merge_range(start: Column, end: Column) -> Column:
    """Compute a range's boundaries in isolation, merging the best-ranked pair until none remains."""

    def merge_best(cuts: Column, _: Column) -> Column:
        ranks = F.transform(
            cuts, lambda cut, i: F.shiftright(_edge(cut, F.get(cuts, i + 2)), _ID_BITS)
        )
        merge_index = let(
            ranks, lambda values: F.array_position(values, F.array_min(values))
        ).cast("int")
        return F.coalesce(F.array_remove(cuts, F.get(cuts, merge_index)), cuts)

    return F.aggregate(F.sequence(start, end), F.sequence(start, end), merge_best)


def _bpe_boundaries() -> Column:
    """Compute BPE boundaries by merging each stride together with the last few preceding pieces.

    A segmentation is the BPE result for the whole word if and only if every adjacent pair of pieces
    is the BPE result for its own characters. So if the first reprocessed piece is unchanged, all
    earlier pieces remain valid. Otherwise, backtrack further and retry.
    """

    def process_stride(cuts: Column, _: Column, end: Column) -> Column:
        def try_merge(result: Column, backtrack_size: Column) -> Column:
            prefix_size = F.greatest(F.size(cuts) - 1 - backtrack_size, F.lit(0))

            def splice_tail(tail: Column) -> Column:
                is_aligned = (prefix_size == 0) | (
                    tail[1] == F.get(cuts, prefix_size + 1)
                )
                return F.when(is_aligned, F.concat(F.slice(cuts, 1, prefix_size), tail))

            return F.coalesce(
                result, let(_bpe_merge_range(cuts[prefix_size], end), splice_tail)
            )

        null_cuts = F.lit(None).cast("array<int>")
        return F.aggregate(
            collection_literal(_BACKTRACK_SIZES, "array<int>"), null_cuts, try_merge
        )

    return _fold_strides(F.lit(0), process_stride)


def _viterbi_boundaries(model: PieceModel) -> Column:
    """Find the best last piece at each position, then backtrack. Ties go to the longer piece."""
    scores = collection_literal(model.path_scores(), "array<float>")

    def make_path(score: Column, length: Column) -> Column:
        return F.struct(score.alias("score"), length.alias("length"))

    def forward_step(history: Column, end: Column) -> Column:
        def extend_path(length: Column) -> Column:
            prev_score = F.element_at(history, -length)["score"]
            return make_path(prev_score + scores[_piece_id(end - length, end)], length)

        lengths = F.sequence(F.lit(1), F.least(end, F.lit(model.longest_piece)))
        return F.array_max(F.transform(lengths, extend_path))

    def backtrack(best_paths: Column) -> Column:
        def backward_step(history: Column, _: Column) -> Column:
            return (
                F.element_at(history, -1)
                - best_paths[F.element_at(history, -1)]["length"]
            )

        return F.reverse(F.array_distinct(_recurrence(F.col("size"), 1, backward_step)))

    initial_path = make_path(F.lit(0).cast("float"), F.lit(0))
    return let(_recurrence(initial_path, model.longest_piece, forward_step), backtrack)


def _recurrence(
    initial: Column, lookback: int, step: Callable[[Column, Column], Column]
) -> Column:
    """Build an array of `initial` followed by `step(history, position)` for each position.

    `history` holds at least the last `lookback` values, or all of them if there are fewer.
    """

    def process_stride(values: Column, start: Column, end: Column) -> Column:
        prefix_size = F.greatest(F.size(values) - lookback, F.lit(0))
        tail = F.aggregate(
            F.sequence(start + 1, end),
            F.slice(values, prefix_size + 1, lookback),
            lambda history, position: F.array_append(history, step(history, position)),
        )
        return F.concat(F.slice(values, 1, prefix_size), tail)

    return _fold_strides(initial, process_stride)


def _token_ids(cuts: Column, chars: Column, model: PieceModel) -> Column:
    def encode_piece(i: Column) -> Column:
        start, end = cuts[i - 1], cuts[i]
        return ids_with_byte_fallback(
            _piece_id(start, end), between(chars, start, end), model
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(cuts) - 1), encode_piece))
