"""Word splitting and hashing shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"
MULTIPLIER = 0x9E3779B97F4A7C15

# Slots of a key bitmap: 8 MB, whatever the size of the data.
BITMAP_SLOTS = 1 << 26

_LOWER = {ord("A") + i: ord("a") + i for i in range(26)}


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array; null and blank texts have none."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def once(value: Column) -> Column:
    """``value``, computed in the projection that holds it and nowhere else.

    The optimiser copies the expression of a filtered or reused column to where it is needed, which
    runs a costly text expression several times. It leaves a column that depends on a row number alone.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text, the same for null and empty texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def byte_table(separators: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns every separator into a space."""
    return bytes(32 if b in separators else _LOWER.get(b, b) for b in range(256))


SPACED_WORDS = byte_table(WHITE_SPACE.encode())
# Letters and digits only; bytes of characters beyond ASCII belong to words.
ALPHANUMERIC_WORDS = byte_table(bytes(b for b in range(0x80) if not (chr(b).isalnum())))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that their minimum and their low bits are fair."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown to the longest text seen."""

    def __init__(self, base: int = MULTIPLIER):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(12, (n - 1).bit_length())
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, np.uint64(base))
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(text: str | None, table: bytes, stems: tuple[int, ...] = ()):
    """One 64-bit hash for each word of ``text`` under a ``byte_table``, in order.

    Words are hashed all at once: a running polynomial sum over the bytes gives the hash of any
    stretch as the difference of two sums. With ``stems``, the result is a list that also has, for each of these
    lengths, the hashes of the words' first bytes; words no longer than that have 0.
    """
    if not text:
        none = np.empty(0, np.uint64)
        return [none] * (1 + len(stems)) if stems else none
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(table), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = raw != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    whole = mix((sums[ends] - sums[starts]) * down[starts])
    if not stems:
        return whole
    cut = [np.where(starts + n < ends, mix((sums[np.minimum(starts + n, len(raw))] - sums[starts]) * down[starts]), np.uint64(0)) for n in stems]
    return [whole, *cut]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = words[:count].copy()
    for i in range(1, n):
        h *= np.uint64(MULTIPLIER)
        h += words[i : i + count]
    return mix(h)


def small_side(table: DataFrame, entries: Column | None = None, most: int = 100_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``most`` rows; a larger one is left to a
    shuffled join. Where rows hold arrays of any length, ``entries`` says how many entries a row counts for."""
    n = table.count() if entries is None else table.agg(F.sum(entries)).first()[0] or 0
    return F.broadcast(table) if n <= most else table


def with_maybe(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``maybe``, false where the value of column ``key`` does not occur in ``keys``.

    A shuffled join then moves only the rows that can match. The keys are broadcast as a bitmap of fixed
    size over their hashes; the more keys there are, the more other rows are marked too, so a true
    ``maybe`` needs the exact join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_SLOTS))
    part, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = keys.select(part.alias("part"), bit.alias("bit")).repartition("part")
    bitmap = marks.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.select("*", part.alias("part"), bit.alias("bit")).join(F.broadcast(bitmap), "part", "left")
    return placed.select(*rows.columns, F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False)).alias("maybe"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0/1 ``label`` to train on: up to ``max_rows``, half of each class, those with the
    lowest hashed ids. The bound keeps the id list small enough to broadcast and the texts small enough
    to collect."""
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64("doc_id")
    halves = [usable.filter(F.col("label") == c).orderBy(order, "doc_id").limit(max_rows // 2) for c in (0, 1)]
    chosen = halves[0].union(halves[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training, to measure accuracy: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
