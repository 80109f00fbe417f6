"""Format conversations for training so that shared beginnings are written once.

Conversations that start with the same turns form a prefix tree: each turn is a
segment below the turn before it. Sorted by the hashes of their turns, the
conversations come in depth-first order, and each adds only those segments that the
one before it lacks. A sequence holds the tokens of such a tree. Position ids count
along a segment's own conversation, and each segment lists the token intervals of its
ancestors, the only other tokens that it may attend to.

Every turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Between the ``<`` and ``|`` of a control string inside a text stands one more
backslash than before, so a text can neither end its turn nor start another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.byte_bpe import ByteBPE, loaded

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.DOTALL)
LEARNED_ROLE = "assistant"
SEQUENCE_TOKENS = 8192
SEQUENCE_CONVERSATIONS = 4096
SEQUENCES = ("sequence_id long, ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
             "segments array<struct<start:int,end:int,attends:array<struct<start:int,end:int>>>>, "
             "conversations array<struct<conv_id:long,segment:int>>")
READ_BACK = "conv_id long, turns array<struct<role:string,text:string>>, formatted string, learned string"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.encode("unicode_escape").decode())


def unescape_role(role: str) -> str:
    return unescape(role).encode().decode("unicode_escape")


class Tree:
    """The prefix tree of one sequence, filled depth first."""

    def __init__(self):
        self.path: list[tuple] = []  # (turn, token ids, learned tokens, segment) from the root to the last turn
        self.ids, self.positions, self.loss, self.segments, self.conversations = [], [], [], [], []
        self.tokens = 0

    def shared(self, turns: list[tuple]) -> int:
        """How many first turns the conversation has in common with the one added last."""
        n = 0
        for (turn, *_), other in zip(self.path, turns, strict=False):
            if turn != other:
                break
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple], encoded: list[tuple]) -> None:
        """Hang the turns that are not shared, given as (ids, learned tokens), below those that are."""
        del self.path[len(turns) - len(encoded):]
        for turn, (ids, learned) in zip(turns[len(self.path):], encoded, strict=True):
            start, n = self.tokens, len(ids)
            above, depth = [], 0
            if self.path:
                parent = self.segments[self.path[-1][3]]
                above = [*parent["attends"], {"start": parent["start"], "end": parent["end"]}]
                if len(above) > 1 and above[-2]["end"] == above[-1]["start"]:
                    above[-2:] = [{"start": above[-2]["start"], "end": above[-1]["end"]}]
                depth = sum(a["end"] - a["start"] for a in above)
            self.ids.append(ids)
            self.positions.append(np.arange(depth, depth + n, dtype=np.int32))
            mask = np.zeros(n, bool)
            mask[learned] = True
            self.loss.append(mask)
            self.path.append((turn, ids, learned, len(self.segments)))
            self.segments.append({"start": start, "end": start + n, "attends": above})
            self.tokens += n
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][3]})

    def row(self, sequence_id: int) -> tuple:
        return (sequence_id, *(np.concatenate(c) for c in (self.ids, self.positions, self.loss)), self.segments, self.conversations)


def _encode(encoder: ByteBPE, turn: tuple[str, str]) -> tuple[np.ndarray, slice]:
    """Token ids of a turn and which of them are learned; marks and text never share a token."""
    role, text = turn
    parts = [np.frombuffer(encoder.encode(p), np.int32) for p in (f"{START}{escape_role(role)}\n", escape(text), END)]
    start = len(parts[0])
    return np.concatenate(parts), slice(start, start + len(parts[1]) if role == LEARNED_ROLE else start)


def format_conversations(turns: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of all conversations, as prefix trees.

    ``turns`` has one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``;
    other columns are ignored. A conversation's rows are ordered by ``turn`` (NULL
    first), then role and text; repeated rows are turns of their own. NULL roles and
    texts are empty. A row without ``conv_id`` is a conversation by itself. Each sequence has

    * ``ids``, ``position_ids`` and ``loss_mask`` (the texts of the assistant) per token,
    * ``segments``: one per distinct turn with its tokens ``start`` to ``end``, and the
      intervals before them that it ``attends`` to,
    * ``conversations``: ids and the last segment of each.

    A sequence ends before ``sequence_tokens``, or after SEQUENCE_CONVERSATIONS (exact
    copies add no tokens), and the next one repeats the beginning that they share. A
    longer conversation has a sequence of its own and is never cut. An empty table has none.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    unnamed = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    conversations = (turns.groupBy("conv_id", unnamed.alias("row"))
                     .agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
                     .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ranks_file)
        next_id = TaskContext.get().partitionId() << 40
        tree = Tree()

        def finished() -> pa.RecordBatch:
            nonlocal next_id, tree
            columns = [pa.array([c], f.type) for c, f in zip(tree.row(next_id), arrow, strict=True)]
            next_id, tree = next_id + 1, Tree()
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        for batch in batches:
            for i in range(batch.num_rows):
                conv_id = batch.column("conv_id")[i].as_py()
                own = [(t["role"], t["text"]) for t in batch.column("turns")[i].as_py()]
                shared = tree.shared(own)
                known = [(ids, learned) for _, ids, learned, _ in tree.path[:shared]]
                more = [_encode(encoder, t) for t in own[shared:]]
                if tree.conversations and (len(tree.conversations) == SEQUENCE_CONVERSATIONS
                                           or tree.tokens + sum(len(ids) for ids, _ in more) > sequence_tokens):
                    yield finished()
                    more = known + more
                tree.add(conv_id, own, more)
        if tree.conversations:
            yield finished()

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    arrow = pa.schema([
        ("sequence_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
        ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", spans)]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])))])
    # The id parts copies of one conversation, so that many of them spread over tasks.
    return (conversations.repartitionByRange("path", "conv_id", "row").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(build, SEQUENCES))


def read_conversations(sequences: DataFrame, ranks_file: str) -> DataFrame:
    """Each conversation as its last segment sees it in :func:`format_conversations`.

    Its tokens are those that the segment attends to, and its own. ``turns`` are roles
    and texts as they were, ``formatted`` is the text with marks, and ``learned`` joins
    the texts under the loss mask.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ranks_file)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss_mask"))
                segments, texts = batch.column("segments")[i].as_py(), {}
                rows = []
                for conversation in batch.column("conversations")[i].as_py():
                    last = conversation["segment"]
                    if last not in texts:
                        spans = [*segments[last]["attends"], segments[last]]
                        seen = np.concatenate([np.arange(s["start"], s["end"]) for s in spans])
                        formatted = encoder.decode(ids[seen].tobytes())
                        edges = np.flatnonzero(np.diff(np.r_[False, mask[seen], False].astype(np.int8))).reshape(-1, 2)
                        texts[last] = ([{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(formatted)], formatted,
                                       "".join(unescape(encoder.decode(ids[seen[a:b]].tobytes())) for a, b in edges.tolist()))
                    rows.append((conversation["conv_id"], *texts[last]))
                for start in range(0, len(rows), 256):
                    columns = zip(*rows[start:start + 256], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    arrow = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                       ("formatted", pa.string()), ("learned", pa.string())])
    return sequences.mapInArrow(read, READ_BACK)
