"""Packs tokenised documents into training sequences of near-equal fill.

A document's full windows become sequences of their own, and halves of windows
are paired. The rests are packed by multiway number differencing: partial partitions are kept with the sums of
their windows, and the two with the largest imbalances are merged again and
again, the fullest windows of one with the emptiest of the other. If a window
then exceeds the capacity, the rests are packed anew into one window more.

Every partition packs its own documents in groups of bounded size, so nothing
is shuffled. A null or empty text is a document of just the end token, repeated
rows are packed one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tables import read_table

CAPACITY = 1024
END = 0
# Documents whose rests are packed together; more give less padding and take longer.
GROUP = 256
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 600_000
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(rf"(?<![{_WHITE}])[{_WHITE}]{{10000,}}(?=[{_WHITE}]|\Z)")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that turns texts into token ids, for a byte-level vocabulary given as ranks.

    Tokens never reach across a space between two visible characters, so a
    text is encoded word by word, and known words are looked up.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    begins_word = np.zeros(max(max(ranks.values()), *SPECIAL.values()) + 1, bool)
    begins_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
    known: dict[str, bytes | None] = {}

    def ids(text: str) -> np.ndarray:
        tokens, done = [], 0
        # The pattern backtracks over white space, which overflows on very long runs. It would take such a run
        # whole, but for the character before the next word, so the run goes to the vocabulary directly.
        for run in _LONG_SPACE.finditer(text):
            tokens += plain_ids(text[done:run.start()])
            tokens += encoding._encode_single_piece(run.group())
            done = run.end()
        return np.array(tokens + plain_ids(text[done:]), "<u4")

    def plain_ids(text: str) -> list[int]:
        return encoding.encode(text, allowed_special="all") if "<|" in text else encoding.encode_ordinary(text)

    def learn(words: list[str]) -> None:
        # White space beside a space would join tokens: such words aren't looked up.
        plain = [word for word in words if word and word == word.strip()]
        known.update(dict.fromkeys(words))
        tokens = ids("".join([" " + word for word in plain]))
        starts = np.flatnonzero(begins_word[tokens]) * 4
        data, ends = tokens.tobytes(), [*starts[1:].tolist(), 4 * len(tokens)]
        known.update(zip(plain, map(data.__getitem__, map(slice, starts.tolist(), ends)), strict=True))

    def encode(texts: list[str]) -> list[np.ndarray]:
        if len(known) > _REMEMBERED:
            known.clear()
        split = [text.split(" ") for text in texts]
        learn(list(set().union(*split).difference(known)))
        result = []
        for text, (first, *words) in zip(texts, split, strict=True):
            try:
                found = b"".join(map(known.__getitem__, words)) if first == first.rstrip() else None
            except TypeError:
                found = None
            result.append(ids(text) if found is None else np.frombuffer(ids(first).tobytes() + found, "<u4"))
        return result

    return encode


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Partition items into windows of near-equal sums; returns the items of each window."""
    order = count()
    joined: list[tuple[int, int]] = []  # nodes above the items: each joins two
    heap = []
    for item, length in enumerate(lengths):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = length, item
        heap.append((-length, next(order), sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, sums, nodes), (_, _, more, others) = heapq.heappop(heap), heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        merged[both] = len(lengths) + len(joined) + np.arange(len(both))
        joined += zip(nodes[both].tolist(), others[both].tolist(), strict=True)
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), next(order), sums, merged[by_size]))
    result = []
    for node in heap[0][3].tolist() if heap else []:
        open_, items = [node] if node >= 0 else [], []
        while open_:
            node = open_.pop()
            if node < len(lengths):
                items.append(node)
            else:
                open_ += joined[node - len(lengths)]
        result.append(items)
    return result


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, from the lower bound upwards, whose differenced sums fit the capacity."""
    for windows in count(max(1, -(-sum(lengths) // capacity))):
        parts = [part for part in difference(lengths, windows) if part]
        if all(sum(lengths[i] for i in part) <= capacity for part in parts):
            return parts


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence.

    ``tokenizer`` is the path of a vocabulary file that every executor has.
    ``ids`` holds the piece's tokens unless ``with_ids`` is false.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{name} long" for name in names) + ", ids array<int>" * with_ids

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        sequences = count(TaskContext.get().partitionId() << 33)
        halves: list[tuple] = []
        rests: list[tuple] = []
        rows: list[tuple] = []

        def put(doc_id, ids, start, end, sequence, offset):
            piece = ids[start:end]
            row = (doc_id, start, end - start, zlib.crc32(piece.tobytes()), len(ids), sequence, offset)
            rows.append((*row, piece.astype(np.int32)) if with_ids else row)

        def put_window(pieces: list[tuple]):
            sequence, offset = next(sequences), 0
            for doc_id, ids, start, end in pieces:
                put(doc_id, ids, start, end, sequence, offset)
                offset += end - start

        def pack_rests():
            if len(halves) % 2:
                rests.append(halves.pop())
            for i in range(0, len(halves), 2):
                put_window(halves[i:i + 2])
            for window in fill_windows([end - start for _, _, start, end in rests], capacity):
                put_window([rests[i] for i in window])
            halves.clear()
            rests.clear()

        def taken() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=[*names, "ids"] if with_ids else names)
            rows.clear()
            return frame

        for batch in batches:
            for at in range(0, len(batch), GROUP):
                part = batch.iloc[at:at + GROUP]
                for doc_id, ids in zip(part["doc_id"], encode([text or "" for text in part["text"]]), strict=True):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    full = len(ids) // capacity * capacity
                    for start in range(0, full, capacity):
                        put_window([(doc_id, ids, start, start + capacity)])
                    # Two halves make a full window, so only shorter rests are left to balance.
                    if len(ids) - full > capacity // 2:
                        halves.append((doc_id, ids, full, full + capacity // 2))
                        full += capacity // 2
                    if full < len(ids):
                        rests.append((doc_id, ids, full, len(ids)))
                pack_rests()
                yield taken()

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY), with_ids=False)
