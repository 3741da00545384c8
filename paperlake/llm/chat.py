"""Chat transcripts as training sequences that share their common beginnings.

Conversations are sorted by their turns, so those with the same first turns follow each other.
Each run of them becomes a prefix tree, written depth first: a turn that several
conversations share is emitted once. Every turn carries the position of its first token in its own
conversation and the intervals of its ancestors, which are all that its tokens may attend
to. A tree is closed when it grows large and the next one repeats the shared turns, so that no
first turn, however frequent, gathers in one task.

The template marks a turn as ``<|turn|>role\\n text <|end|>\\n``. Control strings inside roles
and texts get a backslash after their first character, which reading takes off again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.bpe import Codec, codec

TURN, END = "<|turn|>", "<|end|>\n"
TREE_TOKENS = 1 << 18
TREE_CONVERSATIONS = 1 << 12
LEARNED_ROLE = "assistant"

CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE = re.compile(r"([<\[]\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[]\\*)\\" + CONTROL)

SPAN = "struct<start:int,end:int>"
NODE = (f"struct<start:int,end:int,position:int,loss:{SPAN},attends:array<{SPAN}>,conversations:array<bigint>>")


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn's header, escaped text and end mark."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return f"{TURN}{name}\n", escape(text), END


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        name, text = part.removesuffix(END).split("\n", 1)
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        turns.append((unescape(name), unescape(text)))
    return turns


def turn_tokens(own: Codec, turns: list[tuple[str, str]]) -> dict[tuple, tuple]:
    """Each distinct turn's token ids, and how many its header, text and end mark have."""
    distinct = list(dict.fromkeys(turns))
    ids, counts = own.encode([part for turn in distinct for part in turn_parts(*turn)])
    counts = counts.reshape(-1, 3)
    return dict(zip(distinct, zip(np.split(ids, np.cumsum(counts.sum(axis=1))[:-1]), counts.tolist())))


class Tree:
    """A prefix tree of conversations that come in sorted order, as one token sequence."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.size = self.conversations = 0
        self.nodes: list[dict] = []
        self.path: list[tuple[tuple[str, str], dict]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]], tokens: dict[tuple, tuple]) -> None:
        """Add a conversation; ``tokens`` has each turn's ids and the numbers of them in its parts."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            ids, (head, body, tail) = tokens[turn]
            self.ids.append(ids)
            above = self.path[-1][1] if self.path else None
            start, attends, position = self.size, [], 0
            if above:
                position = above["position"] + above["end"] - above["start"]
                attends = list(above["attends"])
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            self.size += head + body + tail
            learned = {"start": start + head, "end": start + head + body} if turn[0] == LEARNED_ROLE else None
            node = {"start": start, "end": self.size, "position": position, "loss": learned,
                    "attends": attends, "conversations": []}
            self.nodes.append(node)
            self.path.append((turn, node))
        self.path[-1][1]["conversations"].append(conversation)
        self.conversations += 1

    def fits(self, turns: list[tuple[str, str]]) -> bool:
        """Whether a conversation shares its first turn and the tree is still small."""
        return bool(self.path) and self.path[0][0] == turns[0] and self.size < TREE_TOKENS \
            and self.conversations < TREE_CONVERSATIONS


def whole_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's roles and texts in the order of ``turn``.

    Null roles and texts count as empty. Turns with the same number follow by role, then text;
    repeated rows are turns of their own. Rows without a conv_id form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.select("conv_id", said.alias("said")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("said")).alias("said"))
            .select(F.col("conv_id").cast("long").alias("conv_id"),
                    F.transform("said", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def prefix_trees(conversations: DataFrame, vocabulary: bytes) -> DataFrame:
    """(ids, nodes): token sequences of prefix trees over all conversations.

    A node has the tokens from ``start`` to ``end`` of one turn, the ``position`` of the first,
    the ``loss`` span of an assistant's text, the spans that it ``attends`` to besides itself, and the
    ids of the ``conversations`` that end there.
    """
    shipped = conversations.sparkSession.sparkContext.broadcast(vocabulary)
    path = F.transform("turns", lambda t: F.xxhash64(t))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shipped.value)
        tree = Tree()
        for batch in batches:
            talks = [[tuple(t.values()) for t in turns] for turns in batch["turns"].to_pylist()]
            tokens = turn_tokens(own, [turn for turns in talks for turn in turns])
            for conversation, turns in zip(batch["conv_id"].to_pylist(), talks):
                if tree.path and not tree.fits(turns):
                    yield tree_batch(tree)
                    tree = Tree()
                tree.add(conversation, turns, tokens)
        if tree.path:
            yield tree_batch(tree)

    # The id comes last in the order, so that even a repeated conversation spreads over tasks.
    return (conversations.withColumn("path", path).repartitionByRange("path", "conv_id")
            .sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
            .mapInArrow(run, f"ids array<int>, nodes array<{NODE}>"))


def tree_batch(tree: Tree) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    node = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", span),
                      ("attends", pa.list_(span)), ("conversations", pa.list_(pa.int64()))])
    return pa.RecordBatch.from_arrays(
        [pa.array([np.concatenate(tree.ids)], pa.list_(pa.int32())), pa.array([tree.nodes], pa.list_(node))],
        names=["ids", "nodes"])


def read_conversations(trees: DataFrame, vocabulary: bytes) -> DataFrame:
    """(conv_id, formatted, turns, learned) of every conversation, read back from prefix trees.

    ``formatted`` is the marked text that its last turn can attend to, ``turns`` the roles and texts in it,
    and ``learned`` the texts under the loss mask.
    """
    shipped = trees.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shipped.value)
        for batch in batches:
            for ids, nodes in zip(batch["ids"], batch["nodes"].to_pylist()):
                ids = ids.values.to_numpy()
                masks = sorted((n["loss"]["start"], n["loss"]["end"]) for n in nodes if n["loss"])
                starts = np.array([a for a, _ in masks])
                out: list[tuple] = []
                for node in nodes:
                    if not node["conversations"]:
                        continue
                    spans = [(s["start"], s["end"]) for s in (*node["attends"], node)]
                    formatted = "".join(own.decode(ids[a:b].tolist()) for a, b in spans)
                    learned = [unescape(own.decode(ids[a:b].tolist())) for low, high in spans
                               for a, b in masks[np.searchsorted(starts, low):np.searchsorted(starts, high)]]
                    turns = [{"role": r, "text": t} for r, t in read_turns(formatted)]
                    out += [(c, formatted, turns, learned) for c in node["conversations"]]
                    if sum(len(x[1]) for x in out[-len(node["conversations"]):]) > 1 << 22 or len(out) > 1000:
                        yield conversation_batch(out)
                        out = []
                yield conversation_batch(out)

    return trees.mapInArrow(run, "conv_id bigint, formatted string, "
                                 "turns array<struct<role:string,text:string>>, learned array<string>")


def conversation_batch(rows: list[tuple]) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [pa.int64(), pa.string(), pa.list_(turn), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      names=["conv_id", "formatted", "turns", "learned"])


def transcript_digests(rows: DataFrame, vocabulary: bytes) -> DataFrame:
    """Format all conversations, read them back and return digests of what was read."""
    read = read_conversations(prefix_trees(whole_conversations(rows), vocabulary), vocabulary)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
