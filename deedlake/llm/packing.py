"""Pack tokenised documents into training sequences with little padding.

`token_pieces` splits documents into pieces that fit the context window, `pack` assigns the pieces to sequences, and
`sequences` concatenates them. Only the histogram of piece sizes is collected to the driver. The packing plan built
from it allocates rank ranges to sequences, and each piece is assigned by its rank among pieces of the same size.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedlake.llm.arrays import (
    binary_array,
    offsets_of,
    group_indices,
    concat_ranges,
    text_batches,
)
from deedlake.llm.corpus import select_keyed_texts
from deedlake.llm.packing_plan import PackingPattern, plan_sequences
from deedlake.llm.staging import stage
from deedlake.llm.word_tokenizer import WordTokenizer
from deedlake.session import shuffle_partitions
from deedlake.sources.tables import create_local_dataframe

_BLOCK_BYTES = 2**25
_SALTS_PER_TASK = 4
_PIECE_ORDER = ["doc_id", "variant", "start"]


def token_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and split the ids into full windows and a remainder.

    Returns, per piece, `doc_id`, `variant`, `start` (token offset in the document), `length`, `doc_tokens`, and
    `ids` as little-endian unsigned 32-bit integers. The tokenizer must be a `tokenizers` library file that drops
    whitespace, which lets a task encode each distinct word only once.

    Null or empty text yields one piece containing only `end_id`. Duplicate rows, duplicate ids and null ids are
    packed like any other row. Other columns are ignored, and empty input gives empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Validate the tokenizer on the driver so that an unsupported one fails fast rather than in every task.
    WordTokenizer(definition)
    tokenize = partial(
        _tokenize_into_pieces, definition=definition, end_id=end_id, window=window
    )
    piece_schema = "doc_id bigint, variant bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return select_keyed_texts(documents).mapInArrow(tokenize, piece_schema)


def pack(pieces: DataFrame, window: int = 4096, cell: int = 8) -> DataFrame:
    """Assign each row of `token_pieces` a `sequence_id` and an `offset` in that sequence, both contiguous from 0.

    For planning, lengths are rounded up to multiples of `cell` tokens, which bounds the plan size and costs about
    half a cell of padding per piece. Pieces of the same size are interchangeable; ties are broken by document and
    start. `ids` may be omitted or replaced by columns derived from it.
    """
    if window % cell:
        raise ValueError("The window must be a whole number of cells.")
    sized = stage(
        pieces.select(
            struct("*").alias("piece"), ceil(col("length") / cell).alias("size")
        ),
        "pieces",
    )
    histogram = np.zeros(window // cell + 1, np.int64)
    for size, count in sized.groupBy("size").count().collect():
        if size not in range(1, len(histogram)):
            raise ValueError(f"Every piece must have from 1 to {window} tokens.")
        histogram[size] = count

    schema = "size bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint"
    allocations = broadcast(
        create_local_dataframe(
            pieces.sparkSession, _iter_allocations(plan_sequences(histogram)), schema
        )
    )
    assigned = (
        _rank_within_size(sized, histogram)
        .join(allocations, "size")
        .where("rank >= first_rank AND rank < end_rank")
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    preceding = (
        Window.partitionBy("sequence")
        .orderBy(desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("piece.length").over(preceding), lit(0))
    packed_piece = (
        col("piece")
        .withField("sequence_id", col("sequence"))
        .withField("offset", offset)
    )
    return (
        assigned.withColumn("sequence", sequence_id)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def padded_length(n_tokens: Column, window: int) -> Column:
    """Return `n_tokens` if it is a power of two, which can be batched without padding, and `window` otherwise."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)


def sequences(
    packed_pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build one row per `sequence_id` with `n_tokens`, the start `offsets` of its pieces, and its padded `ids`."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    n_bytes = (4 * padded_length(col("n_tokens"), window)).cast("int")
    ids = rpad(concatenated, n_bytes, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _iter_allocations(
    plan: Counter[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the piece rank range and target sequences for each packing pattern and piece size."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * per_sequence, first_sequence, per_sequence
            next_rank[size] += count * per_sequence
        first_sequence += count


def _rank_within_size(sized: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each piece a zero-based `rank` among the pieces of the same size.

    Frequent sizes are salted (the `lane` column) to avoid skew. There is one salt per size, plus four per task.
    """
    rows_per_salt = max(
        math.ceil(
            histogram.sum() / (_SALTS_PER_TASK * shuffle_partitions(sized.sparkSession))
        ),
        1,
    )
    salt_counts = create_local_dataframe(
        sized.sparkSession,
        enumerate((histogram // rows_per_salt + 1).tolist()),
        "size bigint, lanes int",
    )
    sort_keys = [col("piece")[name] for name in _PIECE_ORDER]
    salted = sized.join(broadcast(salt_counts), "size").withColumn(
        "lane", pmod(xxhash64(*sort_keys), "lanes")
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", rank_offset.alias("before"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("size", "lane").orderBy(*sort_keys)
    )
    with_offsets = salted.join(broadcast(salt_offsets), ["size", "lane"])
    return with_offsets.select(
        "piece", "size", (col("before") + rank_in_salt - 1).alias("rank")
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(definition)
    for block in text_batches(batches, _BLOCK_BYTES):
        for rows, ids, ends in tokenizer.encode(block["text"]):
            doc_tokens = np.diff(ends, prepend=0).astype(np.int64) + 1
            piece_counts = -(-doc_tokens // window)
            doc_indices, starts = group_indices(piece_counts), window * concat_ranges(
                0, piece_counts
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            token_ids = binary_array(
                np.insert(ids, ends, end_id), 4 * offsets_of(lengths)
            )
            key_columns = {
                name: block[name][rows].take(doc_indices)
                for name in ("doc_id", "variant")
            }
            yield pa.record_batch(
                key_columns
                | {
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": token_ids,
                }
            )
