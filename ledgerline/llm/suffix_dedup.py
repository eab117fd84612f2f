"""Removes passages that the corpus holds already, byte by byte.

A byte is removed when a string of ``MATCH`` bytes that covers it also starts
earlier: in a document of smaller id, or earlier in the same one.

Suffixes that begin with equal strings must meet. The smallest hash among the
``SEED``-byte windows of a string depends on the string alone, so it names the
partition, and consecutive suffixes mostly share it and travel as one run of
text. Each partition keeps a logarithmic family of suffix arrays: a batch of
runs gets an array of its own, is merge-scanned against the levels that exist,
and levels of similar size merge. Only the first ``MATCH`` bytes of a suffix
matter, so arrays are ordered by their 64-bit hash, which puts equal ones side
by side as the alphabet would.

A null text counts as empty, texts shorter than ``MATCH`` bytes lose nothing,
repeated rows of one document get the same result as a single one, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table, utf8_bytes
from ledgerline.llm.text_hashes import mixed, sliding_minimum, spread, window_hashes

MATCH = 100
SEED = 16
CHUNK = 4 << 20
PARTITION_BYTES = 4 << 20
BATCH_WINDOWS = 1 << 19

_SPANS = "doc_id long, start long, end long"


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of suffixes and name of every run; ``ends`` are the ends of the texts in ``data``."""
    names = sliding_minimum(mixed(window_hashes(data, SEED)), MATCH - SEED + 1)
    first = np.zeros(len(names) + 1, bool)
    first[0] = True
    first[1:-1] = names[1:] != names[:-1]
    inside = np.ones(len(names), bool)
    tails = spread(np.maximum(ends[:-1] - MATCH + 1, 0), np.minimum(ends[:-1], MATCH - 1))
    inside[tails[tails < len(names)]] = False
    first[ends[:-1][ends[:-1] < len(names)]] = True
    first[1:-1] |= inside[1:] != inside[:-1]
    first[-1] = True
    edges = np.flatnonzero(first)
    starts, lengths = edges[:-1], np.diff(edges)
    good = inside[starts]
    return starts[good], lengths[good], names[starts[good]]


def _contents(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for the text of every run: equal for equal texts where two strings tell it all."""
    strings = window_hashes(data, MATCH)
    text = mixed(strings[starts] + mixed(strings[starts + lengths - 1]) + lengths.astype(np.uint64))
    longer = lengths > MATCH
    text[longer] = mixed(np.flatnonzero(longer).astype(np.uint64))
    return text


def _send(partitions: int):
    """Cut texts into runs and pack those for a partition: their places, and every distinct text once."""
    def pack(texts: list[np.ndarray], ids: list[int], offsets: list[int]) -> pd.DataFrame:
        data, sizes = np.concatenate(texts), np.array(list(map(len, texts)))
        ends = np.cumsum(sizes)
        starts, lengths, names = _runs(data, ends)
        text = np.searchsorted(ends, starts, side="right")
        places = np.stack([np.array(ids)[text], starts - (ends - sizes)[text] + np.array(offsets)[text], lengths])
        _, one, content = np.unique(_contents(data, starts, lengths), return_index=True, return_inverse=True)
        target = (mixed(names) % np.uint64(partitions)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        rows, press = [], zstandard.ZstdCompressor(level=1)
        for part in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
            if len(part):
                # Texts in the order of their first places, and differences, compress best.
                _, at, which = np.unique(content[part], return_index=True, return_inverse=True)
                order_of_text = np.argsort(at)
                sent = one[content[part[at[order_of_text]]]]
                which = np.argsort(order_of_text)[which]
                table = np.diff(np.concatenate([places[:, part], which[None, :]]).astype(np.int64), prepend=0)
                rows.append((int(target[part[0]]), press.compress(table.tobytes()),
                             press.compress(data[spread(starts[sent], lengths[sent] + MATCH - 1)].tobytes())))
        return pd.DataFrame(rows, columns=["target", "places", "content"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, ids, offsets, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                for at in range(0, len(data) - MATCH + 1, CHUNK):
                    texts.append(data[at:at + CHUNK + MATCH - 1])
                    ids.append(doc_id)
                    offsets.append(at)
                    held += len(texts[-1])
                    if held >= CHUNK:
                        yield pack(texts, ids, offsets)
                        texts, ids, offsets, held = [], [], [], 0
        if texts:
            yield pack(texts, ids, offsets)

    return run


class SuffixFamily:
    """Suffix arrays of geometrically growing sizes, and the suffixes found to start with a repeated string."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # hashes in order, and suffixes
        self.docs = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.repeated: list[np.ndarray] = []
        self.spans: list[np.ndarray] = []

    def _later(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes ``a`` start later in the corpus than ``b``. A suffix is a run and a place in it."""
        run_a, run_b = a >> 32, b >> 32
        doc_a, doc_b = self.docs[run_a], self.docs[run_b]
        at_a, at_b = self.starts[run_a] + (a & 0xFFFFFFFF), self.starts[run_b] + (b & 0xFFFFFFFF)
        return (doc_a > doc_b) | ((doc_a == doc_b) & (at_a > at_b))

    def add(self, batch: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Index a batch of (places, content) as `_send` packs them."""
        shift = np.cumsum([0, *[int(places[3].max()) + 1 for places, _ in batch]])
        places = np.concatenate([p + np.array([[0], [0], [0], [s]]) for (p, _), s in zip(batch, shift, strict=False)], axis=1)
        data = np.concatenate([content for _, content in batch])
        lengths = np.zeros(shift[-1], np.int64)
        lengths[places[3]] = places[2]
        texts = np.cumsum(lengths + MATCH - 1) - (lengths + MATCH - 1)
        # The earliest run of each text stands for it; the others are repeats from end to end.
        places = places[:, np.lexsort((places[1], places[0]))]
        _, one, which = np.unique(places[3], return_index=True, return_inverse=True)
        again = (places[0] != places[0][one[which]]) | (places[1] != places[1][one[which]])
        self.spans.append(places[:3, again])
        places = places[:, np.sort(one)]
        runs = np.arange(places.shape[1]) + len(self.docs)
        self.docs, self.starts = np.append(self.docs, places[0]), np.append(self.starts, places[1])
        hashes = window_hashes(data, MATCH)[spread(texts[places[3]], places[2])]
        suffixes = np.repeat(runs << 32, places[2]) + spread(np.zeros_like(runs), places[2])
        order = np.argsort(hashes, kind="stable")
        hashes, suffixes = hashes[order], suffixes[order]
        first = np.append(True, hashes[1:] != hashes[:-1])
        if not first.all():
            leader = suffixes[first][np.cumsum(first) - 1]
            self.repeated.append(suffixes[~first][self._later(suffixes[~first], leader[~first])])
            hashes, suffixes = hashes[first], suffixes[first]
        self._scan(hashes, suffixes)

    def _scan(self, hashes: np.ndarray, suffixes: np.ndarray) -> None:
        for known, holders in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            met = known[at] == hashes
            new, at = suffixes[met], at[met]
            old = holders[at]
            late = self._later(new, old)
            self.repeated += [new[late], old[self._later(old, new)]]
            holders[at] = np.where(late, old, new)
            hashes, suffixes = hashes[~met], suffixes[~met]
        if len(hashes):
            self.levels.append((hashes, suffixes))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            both = np.append(a, b)
            order = np.argsort(both, kind="stable")
            self.levels.append((both[order], np.append(x, y)[order]))

    def found(self) -> pd.DataFrame:
        """The byte ranges covered by repeated strings."""
        repeated = np.unique(np.concatenate([np.zeros(0, np.int64), *self.repeated]))
        edge = np.flatnonzero(np.diff(repeated, prepend=-9) != 1)
        count = np.diff(edge, append=len(repeated))
        run = repeated[edge] >> 32
        parts = [np.stack([self.docs[run], self.starts[run] + (repeated[edge] & 0xFFFFFFFF), count]), *self.spans]
        doc_id, start, suffixes = np.concatenate(parts, axis=1)
        return pd.DataFrame({"doc_id": doc_id, "start": start, "end": start + suffixes + MATCH - 1})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    family, waiting, held = SuffixFamily(), [], 0
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for places, content in zip(batch["places"], batch["content"], strict=True):
            places = np.frombuffer(unpack.decompress(places), np.int64).reshape(4, -1).cumsum(axis=1)
            waiting.append((places, np.frombuffer(unpack.decompress(content), np.uint8)))
            held += int(places[2].sum())
            if held >= BATCH_WINDOWS:
                family.add(waiting)
                waiting, held = [], 0
    if waiting:
        family.add(waiting)
    yield family.found()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove: doc_id, start and end. Ranges of a document may overlap."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    runs = docs.select("doc_id", "text").mapInPandas(
        _send(partitions), "target int, places binary, content binary")
    return runs.repartitionById(partitions, "target").mapInPandas(_search, _SPANS)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, data, spans in zip(batch["doc_id"], batch["data"], batch["spans"], strict=True):
            kept, at, count = [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if span[0] > at or not count:
                    kept.append(data[at:span[0]])
                    count += 1
                at = max(at, span[1])
            kept.append(data[at:])
            rows.append((doc_id, len(data), count, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its size in bytes, the number of ranges removed, and the bytes that stay."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select("doc_id", utf8_bytes(F.col("text")).alias("data"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "data", "spans").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as a digest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
