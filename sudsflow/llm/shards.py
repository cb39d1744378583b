"""Questions about the whole corpus, asked and answered in bulk.

Documents are dealt to shards of some megabytes. A shard asks about many keys at once:
it sends one message to each bucket of keys. A bucket sees the messages of all shards
and replies to each. Keys that many documents of a shard hold are asked for once, so a
key in a third of all documents reaches its bucket once from each shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.llm.memory import give_back_memory

#: Text of one shard, which one task holds in memory.
SHARD_BYTES = 8 << 20

#: What a shard knows of one bucket, or a bucket of one shard: named arrays.
Message = dict[str, np.ndarray]


def packed(message: Message) -> bytes:
    """Named arrays as compressed bytes: for each a line with name, type and length, then its values.

    Whole numbers of 64 bits take 32 where all of them fit.
    """
    parts = []
    for name, values in message.items():
        if values.dtype == np.int64 and len(values) and 0 <= values.min() and values.max() < 2**32:
            values = values.astype(np.uint32)
        head = f"{name}:{values.dtype.str}:{len(values)};".encode()
        parts += [len(head).to_bytes(2, "little"), head, values.tobytes()]
    data = b"".join(parts)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> Message:
    message, at = {}, 0
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    while at < len(data):
        head = data[at + 2 : at + 2 + int.from_bytes(data[at : at + 2], "little")]
        name, kind, length = head[:-1].decode().split(":")
        at += 2 + len(head)
        message[name] = np.frombuffer(data, np.dtype(kind), int(length), at)
        at += message[name].nbytes
    return message


def in_shards(documents: DataFrame, doc_id: str, text: str, *more: str) -> tuple[DataFrame, int]:
    """``shard``, ``doc_id``, ``text`` and further columns of the documents, and the number of shards."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = int(size // SHARD_BYTES) + 1
    shard = F.pmod(F.xxhash64(doc_id, text), F.lit(count)).cast("int")
    return documents.select(shard.alias("shard"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *more), count


def in_order(table: pa.Table) -> pa.Table:
    """Rows of a shard in the same order each time they are read."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def split_by_bucket(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that groups keys by bucket, sorted within, and where each bucket starts."""
    bucket = (keys >> np.uint64(32)) % np.uint64(count)
    order = np.lexsort((keys, bucket))
    return order, np.searchsorted(bucket[order], np.arange(count + 1, dtype=np.uint64))


MESSAGES = "bucket int, shard int, message binary"


def outgoing(table: pa.Table, messages: dict[int, Message]) -> pa.Table:
    """Messages of a shard as rows of ``MESSAGES``."""
    shard = table["shard"][0].as_py()
    return pa.table({"bucket": pa.array(list(messages), pa.int32()), "shard": pa.array([shard] * len(messages), pa.int32()), "message": pa.array(list(map(packed, messages.values())), pa.binary())})


def answered(messages: DataFrame, answer: Callable[[list[Message]], list[Message]]) -> DataFrame:
    """``shard``, ``bucket`` and ``reply`` to each message; ``answer`` sees all messages of a bucket."""

    def reply(table: pa.Table) -> pa.Table:
        replies = answer([unpacked(m.as_py()) for m in table["message"]])
        give_back_memory()
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "reply": pa.array(list(map(packed, replies)), pa.binary())})

    return messages.groupBy("bucket").applyInArrow(reply, "shard int, bucket int, reply binary")


def ask(shards: DataFrame, question: Callable[[pa.Table], dict[int, Message]], answer: Callable[[list[Message]], list[Message]]) -> DataFrame:
    """Replies to the messages that ``question`` makes of each shard."""

    def send(table: pa.Table) -> pa.Table:
        messages = outgoing(table, question(table))
        give_back_memory()
        return messages

    return answered(shards.groupBy("shard").applyInArrow(send, MESSAGES), answer)


def with_replies(shards: DataFrame, replies: DataFrame, use: Callable[[pa.Table, dict[int, Message]], pa.Table], schema: str) -> DataFrame:
    """Hand each shard its documents together with the replies that it got, by bucket."""

    def join(table: pa.Table, answered: pa.Table) -> pa.Table:
        result = use(table, {b.as_py(): unpacked(r.as_py()) for b, r in zip(answered["bucket"], answered["reply"])})
        give_back_memory()
        return result

    return shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(join, schema)
