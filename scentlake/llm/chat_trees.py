"""Format conversations as prefix trees for training, so that shared prefixes are computed once.

Sorting conversations by their turns makes those with a common prefix adjacent and gives the depth-first order of
their tree. The sort uses range partitioning, so a prefix shared by a third of them is spread over many tasks. A
conversation with a unique first turn forms its own tree and skips that second shuffle.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scentlake.llm.chat_template import ChatTokenizer, parse_turns, read_ranks, unescape
from scentlake.llm.tables import stored
from scentlake.operators.keyed import join_null_safe, with_key_aggregates
from scentlake.operators.running import with_range_buckets, with_preceding_aggregates
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

MAX_TREE_TOKENS = 32_768
MAX_TURNS = 4_096

_MAX_TOKENS_PER_BATCH = 1 << 19
# Range partition bounds are sampled from this many leading turns, which keeps the sample small.
_TURNS_PER_RANGE = 32

_TREE_SCHEMA = """
    tokens array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, parent int, weight int, attends array<struct<start int, end int>>>>,
    conversations array<struct<conv_id {id}, part bigint, node int>>
"""
_DECODED_SCHEMA = """
    conv_id {id}, part bigint, formatted string, turns array<struct<role string, text string>>, loss_text string
"""
_DIGEST_SCHEMA = """
    conv_id {id}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]

Turn = tuple[str, str]


class _PrefixTree:
    """A prefix tree built depth-first. `path` holds the turns and node indices of the last conversation added."""

    def __init__(self):
        self.tokens = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes = []
        self.conversations = []
        self.path: list[tuple[Turn, int]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        mismatches = (
            depth
            for depth, ((path_turn, _), turn) in enumerate(zip(self.path, turns))
            if path_turn != turn
        )
        return next(mismatches, min(len(self.path), len(turns)))

    def append_turn(self, turn: Turn, tokens: list[int], loss_mask: list[bool]) -> None:
        start = len(self.tokens)
        end = len(self.tokens) + len(tokens)
        parent = self.path[-1][1] if self.path else None
        attends = [] if parent is None else list(self.nodes[parent]["attends"])
        position = sum(span_end - span_start for span_start, span_end in attends)
        attends.append(
            (attends.pop()[0] if attends and attends[-1][1] == start else start, end)
        )
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": start,
                "end": end,
                "parent": parent,
                "weight": 0,
                "attends": attends,
            }
        )
        self.tokens += tokens
        self.position_ids += range(position, position + len(tokens))
        self.loss_mask += loss_mask

    def end_conversation(self, conv_id: object, part: int) -> None:
        self.conversations.append(
            {"conv_id": conv_id, "part": part, "node": self.path[-1][1]}
        )
        for _, node in self.path:
            self.nodes[node]["weight"] += 1


def _build_trees(
    batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer, max_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for batch in batches:
        for conv_id, part, raw_turns in zip(
            batch["conv_id"].to_pylist(), batch["part"].to_pylist(), batch["turns"]
        ):
            turns = [(turn["role"], turn["text"]) for turn in raw_turns.as_py()]
            n_shared = tree.shared_turns(turns)
            encoded = [tokenizer.encode_turn(*turn) for turn in turns[n_shared:]]
            n_added = sum(len(tokens) for tokens, _ in encoded)
            is_full = (
                n_added
                and len(tree.tokens) + n_added > max_tokens
                or len(tree.conversations) >= max_tokens
            )
            if tree.nodes and (is_full or not n_shared):
                yield tree
                tree, encoded, n_shared = (
                    _PrefixTree(),
                    [tokenizer.encode_turn(*turn) for turn in turns[:n_shared]]
                    + encoded,
                    0,
                )
            del tree.path[n_shared:]
            for turn, (tokens, loss_mask) in zip(turns[n_shared:], encoded):
                tree.append_turn(turn, tokens, loss_mask)
            tree.end_conversation(conv_id, part)
    if tree.nodes:
        yield tree


def _to_arrow_batches(
    sized_rows: Iterator[tuple[int, dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (size, row) pairs into Arrow batches of bounded size. Sizes are text lengths in tokens or characters."""
    rows, batch_size = [], 0
    for size, row in sized_rows:
        rows.append(row)
        batch_size += size
        if batch_size >= _MAX_TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch], ranks: dict, max_tokens: int, schema: pa.Schema
) -> Iterator:
    trees = _build_trees(batches, ChatTokenizer(ranks), max_tokens)
    return _to_arrow_batches(
        ((len(tree.tokens) + len(tree.conversations), vars(tree)) for tree in trees),
        schema,
    )


def _build_schema(layout: str, source_schema: StructType) -> StructType:
    return StructType.fromDDL(
        layout.format(id=source_schema["conv_id"].dataType.simpleString())
    )


def _find_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    return (
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .select("conv_id")
    )


def _with_part_numbers(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a part column that increments every `max_turns` turns, without sorting a long conversation in one task."""
    long_ids = stored(_find_long_conversations(turns, max_turns))
    unsplit = turns.withColumn("part", F.lit(0).cast("bigint"))
    if long_ids.isEmpty():
        return unsplit
    long_turns = join_null_safe(turns, long_ids, ["conv_id"], "left_semi")
    # Break ties with a row ID, so that even large numbers of duplicate rows can be spread across buckets.
    order = [*_TURN_ORDER, "row"]
    bucketed = stored(
        with_range_buckets(
            stored(long_turns.withColumn("row", F.monotonically_increasing_id())),
            ["conv_id", *order],
        )
    )
    ranked = with_preceding_aggregates(
        bucketed, ["conv_id"], order, F.col("stretch"), earlier=(F.sum, F.lit(1))
    )
    parts = ranked.select(*turns.columns, F.floor(F.col("earlier") / max_turns))
    return join_null_safe(unsplit, long_ids, ["conv_id"], "left_anti").union(parts)


def _find_shared_first_turns(turns: DataFrame) -> DataFrame:
    """Return conv_id and part for examples whose first turn has the same hash as another example's."""
    first = F.min(F.struct(*_TURN_ORDER))
    hashes = stored(
        turns.groupBy("conv_id", "part").agg(
            F.xxhash64(first["role"], first["text"]).alias("opening")
        )
    )
    with_counts = with_key_aggregates(hashes, ["opening"], count=F.count("*"))
    return stored(with_counts.where(F.col("count") > 1).select("conv_id", "part"))


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Return conv_id, part and turns per example, with each tree's examples adjacent and in depth-first order."""
    # Marker rows with a null turn flag a shared first turn, which avoids joining the text data.
    rows = turns.select("conv_id", "part", F.struct(*_TURN_ORDER).alias("turn"))
    rows = rows.unionByName(_find_shared_first_turns(turns), allowMissingColumns=True)
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    has_shared_prefix = F.bool_or(F.col("turn").isNull())
    examples = rows.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns"), has_shared_prefix.alias("shares")
    )

    paths = examples.where("shares").withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    partitioned = paths.repartitionByRange(
        F.slice("path", 1, _TURNS_PER_RANGE), "conv_id", "part"
    )
    sorted_examples = partitioned.sortWithinPartitions("path", "conv_id").drop("path")
    return sorted_examples.union(examples.where(~F.col("shares"))).drop("shares")


def build_prefix_trees(
    turns: DataFrame,
    ranks_file: str | Path | None = None,
    max_tokens: int = MAX_TREE_TOKENS,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Build one training row per prefix tree from the conversations in `turns` (conv_id, turn, role, text).

    - tokens: each distinct prefix once, depth-first, encoded with the `ranks_file` vocabulary (bytes by default).
    - position_ids: each token's position within its conversation.
    - loss_mask: true for assistant text.
    - nodes: one per turn, with its token range [start, end), its parent, its loss weight (the number of conversations
      passing through it) and attends (the token ranges of the node and its ancestors, for causal attention).
    - conversations: each conv_id and part with the node of its last turn.

    A tree that would exceed `max_tokens` or cross a partition boundary continues as a new tree that repeats the shared
    prefix. Nothing is dropped: a conversation longer than `max_tokens` gets its own tree, and one with more than
    `max_turns` turns is split into parts, each a separate example.

    Rows are ordered by turn (nulls last), then role and text; duplicate rows become repeated turns. A null role or
    text is treated as empty, and rows with a null conv_id form a single conversation.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", role, text
    )
    schema = _build_schema(_TREE_SCHEMA, turns.schema)
    build_batches = partial(
        _build_tree_batches,
        ranks=read_ranks(ranks_file),
        max_tokens=max_tokens,
        schema=to_arrow_schema(schema),
    )
    return _sort_depth_first(_with_part_numbers(rows, max_turns)).mapInArrow(
        build_batches, schema
    )


def _decode_conversations(
    batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer
) -> Iterator[tuple[int, dict]]:
    for batch in batches:
        for tokens, loss_mask, nodes, conversations in zip(*batch.columns):
            tokens = tokens.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for conversation in conversations.as_py():
                intervals = nodes[conversation["node"]]["attends"].as_py()
                indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                formatted = tokenizer.decode(tokens[indices].tolist())
                loss_text = unescape(
                    tokenizer.decode(tokens[indices[loss_mask[indices]]].tolist())
                )
                row = {
                    "formatted": formatted,
                    "turns": list(parse_turns(formatted)),
                    "loss_text": loss_text,
                }
                yield len(indices), conversation | row


def decode_prefix_trees(
    trees: DataFrame, ranks_file: str | Path | None = None
) -> DataFrame:
    """Decode each conversation in the output of `build_prefix_trees` from the tokens its last turn attends to.

    Returns conv_id, part, formatted (the text the model sees, including template markers), turns (parsed from that
    text) and loss_text (all text selected by the loss mask, unescaped).
    """
    schema = _build_schema(
        _DECODED_SCHEMA, trees.schema["conversations"].dataType.elementType
    )
    ranks = read_ranks(ranks_file)
    arrow_schema = to_arrow_schema(schema)
    return trees.select("tokens", "loss_mask", "nodes", "conversations").mapInArrow(
        lambda batches: _to_arrow_batches(
            _decode_conversations(batches, ChatTokenizer(ranks)), arrow_schema
        ),
        schema,
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict]]:
    """Hash each conversation incrementally, one part at a time. Its parts must be consecutive in the input."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, key=itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = np.zeros(3, np.int64)
        for part in parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            sizes += [len(part[name]) for name in ("turns", "loss_text", "formatted")]
        counts = dict(zip(("n_turns", "loss_chars", "formatted_chars"), sizes.tolist()))
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield counts["formatted_chars"], {"conv_id": conv_id, **counts, **digests}


def compute_round_trip_digests(
    turns: DataFrame, ranks_file: str | Path | None = None, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Encode, decode and hash each conversation, so that callers can verify the round trip is lossless.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, each followed by a line feed), loss_chars and
    loss_sha256 (of all text selected by the loss mask) and formatted_chars. Only multi-part conversations need an
    extra shuffle.
    """
    long_ids = stored(_find_long_conversations(turns, max_turns))

    def round_trip(how: str) -> DataFrame:
        subset = join_null_safe(
            turns.select("conv_id", "turn", "role", "text"), long_ids, ["conv_id"], how
        )
        return decode_prefix_trees(
            build_prefix_trees(subset, ranks_file, max_turns=max_turns), ranks_file
        )

    if long_ids.isEmpty():
        parts = decode_prefix_trees(
            build_prefix_trees(turns, ranks_file, max_turns=max_turns), ranks_file
        )
    else:
        colocated_parts = (
            round_trip("left_semi")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        parts = round_trip("left_anti").union(colocated_parts)
    schema = _build_schema(_DIGEST_SCHEMA, turns.schema)
    arrow_schema = to_arrow_schema(schema)
    return parts.mapInArrow(
        lambda batches: _to_arrow_batches(_digest_conversations(batches), arrow_schema),
        schema,
    )
