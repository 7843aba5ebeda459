"""SentencePiece word segmentation using a lattice built from DataFrame operations.

Each word is exploded into substrings and joined to the piece table. The matches are the lattice
*edges*, which are grouped by word and reduced to *cuts*, a bitmask of piece boundaries.
Unigram models use the Viterbi path. BPE scores are merge ranks and cannot be meaningfully summed,
so BPE models apply the edges in rank order instead.

Each edge is packed into one integer. From the high bits down, it holds the piece's rank, a mask of
the characters it covers, and the piece's id. Edges therefore sort by rank and then by end position.
Words too long for the mask use an array-based lattice; see `piece_long_words`.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import piece_long_words
from tripmart.llm.columns import collection_literal, let, shift_left
from tripmart.llm.piece_model import PieceModel

MAX_WORD_LENGTH = 26

_ID_BITS = 18
_ID_MASK = (1 << _ID_BITS) - 1
_COVER_MASK = ((1 << MAX_WORD_LENGTH) - 1) << _ID_BITS
_RANK_SHIFT = _ID_BITS + MAX_WORD_LENGTH + 1


def segment(words: DataFrame, tag_col: str, model: PieceModel) -> DataFrame:
    """Add the token `ids` for each `word`. The only other column is `tag_col`, which must be non-null.

    A word with multiple tags is segmented once, and empty words are dropped. If the input is
    partitioned by word, only words longer than `MAX_WORD_LENGTH` characters are shuffled again.
    """
    # Computing size as an aggregate prevents pushdown of both filters, so the shuffle runs only once.
    size = F.max(F.length("word")).alias("size")
    distinct_words = words.groupBy("word").agg(
        F.collect_list(tag_col).alias("tags"), size
    )
    pieces = F.broadcast(_build_piece_table(words.sparkSession, model))
    short_words = _segment_short(
        distinct_words.filter(F.col("size").between(1, MAX_WORD_LENGTH)), pieces, model
    )
    long_words = piece_long_words.segment(
        distinct_words.filter(F.col("size") > MAX_WORD_LENGTH), pieces, model
    )
    return short_words.union(long_words).select(
        F.explode("tags").alias(tag_col), "word", "ids"
    )


def _segment_short(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    word = F.col("word")
    start = F.col("start")
    length = F.col("length")
    max_length = F.least(F.col("size") - start, F.lit(model.longest_piece))
    substrings = (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
        .withColumn("piece", F.substring(word, start + 1, length))
    )
    matched = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    span_mask = shift_left(_bit(length) - _bit(F.lit(0)), start)
    rank_and_id = F.shiftleft("rank", _RANK_SHIFT) + F.col("id")
    edge = F.coalesce(rank_and_id, F.lit(model.unknown_id)).bitwiseOR(span_mask)
    # Attach the tags to one edge per word to avoid joining them back later.
    tags = F.when((start == 0) & (length == 1), F.col("tags"))
    edges = matched.select(word, edge.alias("edge"), tags.alias("tags"), "is_irregular")
    lattices = edges.groupBy(word).agg(
        F.sort_array(F.collect_list("edge")).alias("edges"),
        F.first("tags", True).alias("tags"),
        F.bool_or("is_irregular").alias("is_irregular"),
    )
    cuts = (
        _bpe_boundaries(F.length(word))
        if model.is_bpe
        else _viterbi_boundaries(F.length(word), model)
    )
    ids = let(let(cuts, _path_edges), lambda path: _token_ids(path, word, model))
    return lattices.select(word, ids.alias("ids"), "tags")


def _build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build the piece lookup table. It has fewer than 2^18 rows, which bounds the broadcast size.

    A BPE piece is flagged `is_irregular` if a single merge pass in rank order would not produce it.
    """
    if len(model.scores) > _ID_MASK:
        raise ValueError(f"The lattice takes models of at most {_ID_MASK} pieces")
    ranks = dict.fromkeys(model.ids, 0)
    if model.is_bpe:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(model.scores), reverse=True))
        }
        ranks = {
            piece: rank_by_score[model.scores[piece_id]]
            for piece, piece_id in model.ids.items()
        }
    columns = {
        "piece": list(model.ids),
        "id": list(model.ids.values()),
        "rank": list(ranks.values()),
        "is_irregular": [
            model.is_bpe and not _is_built_in_order(piece, ranks) for piece in ranks
        ],
    }
    return spark.createDataFrame(pa.table(columns))


def _is_built_in_order(piece: str, ranks: Mapping[str, int]) -> bool:
    """Check whether the single pass in `_bpe_boundaries` fully merges the piece's characters."""
    spans = ((start, end) for end in range(len(piece) + 1) for start in range(end - 1))
    edges = ((ranks[piece[a:b]], b, -a) for a, b in spans if piece[a:b] in ranks)
    cuts = list(range(len(piece) + 1))
    for _, end, neg_start in sorted(edges):
        if -neg_start in cuts and cuts[(i := cuts.index(-neg_start)) + 2 : i + 3] == [
            end
        ]:
            del cuts[i + 1]
    return len(cuts) == 2


def _bit(position: Column) -> Column:
    """Return the bit for a character position, as used in edge span masks and in `cuts`."""
    return shift_left(F.lit(1 << _ID_BITS).cast("long"), position)


def _first_bit(edge: Column) -> Column:
    span_mask = edge.bitwiseAND(_COVER_MASK)
    return span_mask.bitwiseAND(-span_mask)


def _bit_after(edge: Column) -> Column:
    return edge.bitwiseAND(_COVER_MASK) + _first_bit(edge)


def _spans_exactly(edge: Column, cuts: Column, num_pieces: int) -> Column:
    return (
        (F.bit_count(cuts.bitwiseAND(edge)) == num_pieces)
        & (cuts.bitwiseAND(_first_bit(edge)) != 0)
        & (cuts.bitwiseAND(_bit_after(edge)) != 0)
    )


def _bpe_boundaries(word_length: Column) -> Column:
    """Compute BPE boundaries by merging adjacent pieces, starting from single characters.

    One pass in rank order is enough unless a piece outranks one of its own parts. In that case,
    the edges are rescanned for the best candidate after every merge.
    """

    def merge(cuts: Column, edge: Column) -> Column:
        merged = cuts.bitwiseAND(F.bitwise_not(edge)).bitwiseOR(_first_bit(edge))
        return F.when(_spans_exactly(edge, cuts, 2), merged).otherwise(cuts)

    def merge_best(cuts: Column, _: Column) -> Column:
        best_edge = F.get(
            F.filter("edges", lambda edge: _spans_exactly(edge, cuts, 2)), 0
        )
        return let(best_edge, lambda edge: merge(cuts, edge))

    initial_cuts = _bit(word_length + 1) - _bit(F.lit(0))
    multi_pass_cuts = F.aggregate(
        F.sequence(F.lit(1), word_length), initial_cuts, merge_best
    )
    single_pass_cuts = F.aggregate("edges", initial_cuts, merge)
    return F.when(F.col("is_irregular"), multi_pass_cuts).otherwise(single_pass_cuts)


def _viterbi_boundaries(word_length: Column, model: PieceModel) -> Column:
    """Compute unigram boundaries with the Viterbi algorithm. Ties go to the longer last piece."""
    scores = collection_literal(model.path_scores(), "array<float>")

    def make_path(score: Column, last_length: Column, cuts: Column) -> Column:
        return F.struct(
            score.alias("score"), last_length.alias("last"), cuts.alias("cuts")
        )

    def forward_step(best_paths: Column, end: Column) -> Column:
        def extend_path(edge: Column) -> Column:
            length = F.bit_count(edge.bitwiseAND(_COVER_MASK))
            prev_path = best_paths[end - length]
            score = prev_path["score"] + scores[edge.bitwiseAND(_ID_MASK).cast("int")]
            return make_path(score, length, prev_path["cuts"].bitwiseOR(_bit(end)))

        incoming_edges = F.filter("edges", lambda edge: _bit_after(edge) == _bit(end))
        return F.array_append(
            best_paths, F.array_max(F.transform(incoming_edges, extend_path))
        )

    initial_paths = F.array(make_path(F.lit(0).cast("float"), F.lit(0), _bit(F.lit(0))))
    return F.aggregate(
        F.sequence(F.lit(1), word_length),
        initial_paths,
        forward_step,
        lambda paths: paths[word_length]["cuts"],
    )


def _path_edges(cuts: Column) -> Column:
    """Return the edges between adjacent boundaries, ordered left to right."""
    selected = F.filter("edges", lambda edge: _spans_exactly(edge, cuts, 1))
    return F.sort_array(
        F.transform(selected, lambda edge: edge.bitwiseAND(_COVER_MASK | _ID_MASK))
    )


def _token_ids(path: Column, word: Column, model: PieceModel) -> Column:
    def edge_to_ids(edge: Column) -> Column:
        position = F.bit_count(_first_bit(edge) - 1) - _ID_BITS
        piece_id = edge.bitwiseAND(_ID_MASK).cast("int")
        return piece_long_words.ids_with_byte_fallback(
            piece_id, F.substring(word, position + 1, 1), model
        )

    return F.flatten(F.transform(path, edge_to_ids))
