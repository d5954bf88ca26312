"""Remove long passages that occur more than once, found in a collection's Burrows-Wheeler order.

The order of all suffixes of a text collection puts repeated strings next to
each other. Built column by column, from the last symbol of every string to the
first, it needs one round per column: each round puts one more symbol before
every string, sorts them stably by it, and updates how much neighbours share.
That takes as many rounds as the longest string has symbols, so whole documents
are not put in at once.

Instead each document is cut into overlapping pieces around anchors, short
strings chosen by hash within every window of the wanted length. Equal windows
choose the same anchor at the same place. So pieces with different anchors have
nothing to compare, pieces with the same one are lined up at it, and a few
hundred rounds suffice whatever the documents' length. Equal pieces go in once
with the number of their occurrences; an anchor with a single piece needs no
rounds at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, Hasher, blocks, free_names, list_column, mix
from accountlens.session import work_dir

#: Bytes of a string that counts as repeated, and of an anchor.
WIDTH = 200
ANCHOR = 32
#: Pieces sorted together in one task; anchors with more different pieces compare their windows by digest.
PIECES = 8000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def pieces(block, width: int, anchor: int) -> tuple[np.ndarray, ...] | None:
    """Text, first window, windows, bytes from there to the anchor, anchor hash and digest of each piece."""
    n = len(block.data)
    if n < width:
        return None
    length = block.ends - block.starts
    whole = np.repeat(block.ends, length)[:n - width + 1] >= np.arange(width, n + 1)
    if not whole.any():
        return None
    hasher, bits = Hasher(block.data), U64(n.bit_length())
    hashes = hasher.windows(anchor)
    # The place in the low bits makes the first of equal anchors the least.
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=U64)
    at = (sliding_minimum(ranked, width - anchor + 1) & U64((1 << int(bits)) - 1)).astype(np.int64)
    change = np.concatenate([[True], (at[1:] != at[:-1]) | ~whole[:-1]])
    first = np.flatnonzero(whole & change)
    last = np.flatnonzero(whole & np.concatenate([change[1:] | ~whole[1:], [True]]))
    at, left = at[first], at[first] - first
    text = np.searchsorted(block.starts, first, "right") - 1
    digest = mix(hasher(first, last + width) ^ mix(left.astype(U64) + U64(7)))
    return text, first - block.starts[text], last - first + 1, left, mix(hashes[at]), digest


def shared_windows(groups: np.ndarray, left: np.ndarray, strings: list[bytes], width: int,
                   anchor: int) -> np.ndarray:
    """Which windows of each string occur in another string of its group, lined up at their anchors.

    Builds the positional Burrows-Wheeler order of all strings, one symbol of
    each per round. ``shares[i]`` is how many symbols the i-th string in the
    order has in common with the one before it, from the current column on.
    """
    reach = width - anchor
    columns, n = reach + width, len(strings)
    symbols = np.full((columns, n), 256, np.int16)  # 256: outside the string, equal to nothing
    length = np.array([len(s) for s in strings])
    row = np.repeat(np.arange(n), length)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(reach - left, length)
    symbols[place, row] = np.frombuffer(b"".join(strings), np.uint8)

    order = np.argsort(groups, kind="stable")
    number = np.concatenate([[0], np.cumsum(np.diff(groups[order]) != 0)]) * 257
    shares, found = np.zeros(n + 1, np.int64), np.zeros((n, reach + 1), bool)
    for column in range(columns - 1, -1, -1):
        key = number + symbols[column, order]
        move = np.argsort(key, kind="stable")
        order, key = order[move], key[move]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 257 != 256)) + 1
        new = np.zeros(n + 1, np.int64)
        if len(same):
            before, own = move[same - 1] + 1, move[same] + 1
            # Strings that now are neighbours share the least that any between them did.
            new[same] = 1 + np.minimum.reduceat(shares, np.stack([before, own], axis=1).ravel())[::2]
        shares = new
        if column <= reach:
            found[order, column] = (shares[:-1] >= width) | (shares[1:] >= width)
    return found


def runs(mask: np.ndarray) -> list[np.ndarray]:
    """Begin and end of each run of ones, row by row, as flat arrays."""
    edges = np.diff(np.pad(mask.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, at = np.nonzero(edges)
    return np.split(at.astype(np.int32), np.cumsum(np.bincount(row, minlength=len(mask)))[:-1])


def _find(width: int, anchor: int):
    def run(batches):
        for batch in batches:
            for b in blocks(batch.column("text")):
                found = pieces(b, width, anchor)
                if found:
                    text, start, count, left, key, digest = found
                    at = pa.array(text + b.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(at), batch.column("text_hash").take(at), pa.array(start),
                         pa.array(count.astype(np.int32)), pa.array(left.astype(np.int32)),
                         pa.array(key.view(np.int64)), pa.array(digest.view(np.int64))],
                        names=["id", "text_hash", "start", "windows", "left", "anchor", "digest"])
    return run


def _sort(width: int, anchor: int):
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("spans", pa.list_(pa.int32()))])

    def run(table: pa.Table) -> pa.Table:
        left, windows = table["left"].to_numpy().astype(np.int64), table["windows"].to_numpy()
        found = shared_windows(table["anchor"].to_numpy(), left, table["piece"].to_pylist(), width, anchor)
        # Columns count from the farthest place of an anchor; windows from the piece's own start.
        at = np.arange(width - anchor + 1) + (left - (width - anchor))[:, None]
        inside = (at >= 0) & (at < windows[:, None])
        every = inside & (table["n"].to_numpy() > 1)[:, None]
        spans = runs(found & inside | every)
        spans = [s + np.int32(shift) for s, shift in zip(spans, left - (width - anchor))]
        return pa.Table.from_arrays([table["anchor"], table["digest"], list_column(spans, pa.int32())], schema=schema)
    return run


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   anchor: int = ANCHOR, most_pieces: int = PIECES) -> DataFrame:
    """Bytes of each text that lie in a string of ``width`` bytes which also starts elsewhere.

    Returns ``id``, ``text_hash`` and ``spans``, a list of begins and ends that
    may overlap, for the texts that have any.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeats")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.xxhash64(text_col).alias("text_hash"))
    kind = texts.schema["id"].dataType.simpleString()
    cut = keep(texts.mapInArrow(_find(width, anchor), f"id {kind}, text_hash long, start long, windows int, left int, "
                                "anchor long, digest long"), "pieces")

    # Different pieces with their number of occurrences, where an anchor has more than one occurrence.
    place = F.struct("id", "text_hash", "start", "windows", "left")
    kinds = cut.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    kinds = keep(kinds.join(anchors.where("total > 1"), "anchor")
                 .select("anchor", "digest", "n", "kinds", "one.*"), "kinds")
    alone = kinds.where("kinds = 1").select("anchor", "digest", F.array(F.lit(0), F.col("windows")).alias("spans"))

    # The bytes of pieces that have others to compare with.
    asked = (kinds.where("kinds > 1").groupBy("id", "text_hash")
             .agg(F.collect_list(F.struct("anchor", "digest", "n", "kinds", "start", "windows", "left")).alias("asked")))
    asked = keep(asked, "asked").toDF("own_id", "own_hash", "asked")
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    data = F.substring(F.col("data"), F.col("p.start").cast("int") + 1, F.col("p.windows") + width - 1)
    lent = keep(texts.join(asked, same).select(F.col("text").cast("binary").alias("data"), F.explode("asked").alias("p"))
                .select("p.*", data.alias("piece")).dropDuplicates(["anchor", "digest"]), "lent")
    groups = max(1, -(-lent.count() * 2 // most_pieces))
    sorted_ = (lent.where(F.col("kinds") <= most_pieces)
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
               .applyInArrow(_sort(width, anchor), "anchor long, digest long, spans array<int>"))
    # An anchor with too many different pieces for one task: count each window's digest instead.
    window = (lent.where(F.col("kinds") > most_pieces)
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
              .select("anchor", "digest", "n", "at", F.md5(F.substring("piece", F.col("at") + 1, F.lit(width))).alias("w")))
    often = window.groupBy("w").agg(F.sum("n").alias("total")).where("total > 1").select("w")
    counted = window.join(often, "w").select("anchor", "digest", F.array(F.col("at"), F.col("at") + 1).alias("spans"))

    marks = keep(alone.unionByName(sorted_).unionByName(counted).where(F.size("spans") > 0), "marks")
    bytes_ = F.transform("spans", lambda x, i: F.col("start") + x + F.when(i % 2 == 1, width - 1).otherwise(0))
    return (cut.join(marks, ["anchor", "digest"]).select("id", "text_hash", bytes_.alias("spans"))
            .groupBy("id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _cut(text_col: str, spans_col: str, new: tuple[str, ...]):
    """Replaces the spans by what they leave of each text. Results go out block by block, so few texts are held twice."""
    def run(batches):
        for batch in batches:
            names = [x for x in batch.schema.names if x != spans_col]
            for b in blocks(batch.column(text_col)):
                rows, kept, counts = batch.slice(b.first, len(b)), [], np.zeros((3, len(b)), np.int64)
                spans = rows.column(spans_col)
                for i in range(len(b)):
                    text, own = b.text(i), spans[i]
                    left, removed, n = [], 0, 0
                    if own.is_valid:
                        pairs = own.values.to_numpy().reshape(-1, 2)
                        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                        reach = np.maximum.accumulate(pairs[:, 1])
                        opens = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] > reach[:-1]]))
                        begins, ends = pairs[opens, 0], reach[np.append(opens[1:] - 1, len(reach) - 1)]
                        at, n = 0, len(opens)
                        for a, e in zip(begins.tolist(), ends.tolist()):
                            left.append(text[at:a])
                            at, removed = e, removed + e - a
                        left.append(text[at:])
                    kept.append(b"".join(left) if n else text)
                    counts[:, i] = len(text), removed, n
                yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in names), pa.array(kept, pa.binary()),
                                                  *map(pa.array, counts)], names=[*names, *new])
    return run


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    anchor: int = ANCHOR, most_pieces: int = PIECES) -> DataFrame:
    """All columns of ``documents`` with what is left of each text once repeated passages are gone.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    anywhere else, in the same text or another. Strings count as they are in
    the input, so every copy of a passage goes. New columns, which replace any
    of the same names: ``kept`` (binary, the bytes that remain), ``n_bytes`` of
    the text, ``n_removed`` and ``n_spans``, the number of removed runs. A null
    text is an empty one. Rows that repeat are copies of each other.
    """
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    documents = documents.drop(*(c for c in new if c not in (id_col, text_col)))
    spans = repeated_spans(documents, id_col, text_col, width, anchor, most_pieces)
    own_id, own_hash, own_spans = free_names(documents.columns, "own_id", "own_hash", "own_spans")
    spans = spans.toDF(own_id, own_hash, own_spans)
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(text_col) == F.col(own_hash))
    joined = documents.join(spans, same, "left").select(*(documents[c] for c in documents.columns), own_spans)

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return joined.mapInArrow(_cut(text_col, own_spans, new),
                             ", ".join([*schema, "kept binary, n_bytes long, n_removed long, n_spans long"]))
