"""Find exact copies of texts with an index of their digests that takes insertions and deletions.

The index is dealt over shards by digest. Each shard holds a cuckoo filter, two bytes a slot, in front of its
stored content: the full digest of every live text with the document that stays and the number of
copies. A digest that the filter doesn't know is new. One that it seems to know is verified against the stored
digests, since fingerprints can collide. A filter that overflows is built anew at twice its size from the stored keys.
"""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.workspace import new_work_dir

SLOTS, MAX_KICKS = 4, 200


class CuckooFilter:
    """Two-byte fingerprints in buckets of four; each digest has two buckets it may be in."""

    def __init__(self, buckets: int, slots: bytes = b""):
        """``buckets`` is a power of two; ``slots`` restores a stored filter."""
        self.mask = buckets - 1
        self.slots = array("H", slots or bytes(2 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return print_, first, self._other(first, print_)

    def _other(self, bucket: int, print_: int) -> int:
        return bucket ^ (print_ * 0x5BD1E995 >> 7 & self.mask)

    def _find(self, bucket: int, print_: int) -> int:
        """The slot of the bucket that holds the fingerprint, or -1; 0 stands for a free slot."""
        at = SLOTS * bucket
        for slot in range(at, at + SLOTS):
            if self.slots[slot] == print_:
                return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        print_, first, second = self._places(digest)
        return self._find(first, print_) >= 0 or self._find(second, print_) >= 0

    def insert(self, digest: bytes) -> bool:
        """False if the filter overflows; one fingerprint is then lost, and the filter must be built anew."""
        print_, first, second = self._places(digest)
        for bucket in (first, second):
            if (slot := self._find(bucket, 0)) >= 0:
                self.slots[slot] = print_
                return True
        bucket = second
        for kick in range(MAX_KICKS):
            slot = SLOTS * bucket + kick % SLOTS
            print_, self.slots[slot] = self.slots[slot], print_
            bucket = self._other(bucket, print_)
            if (slot := self._find(bucket, 0)) >= 0:
                self.slots[slot] = print_
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out a digest that was inserted."""
        print_, first, second = self._places(digest)
        slot = max(self._find(first, print_), self._find(second, print_))
        self.slots[slot] = 0


class Shard:
    """The live digests of one shard: ``content`` has the document that stays and the copies for each."""

    def __init__(self, content: dict[bytes, tuple[int | None, int]] | None = None, slots: bytes = b""):
        self.content = content or {}
        self.filter = CuckooFilter(max(1, len(slots) // (2 * SLOTS)), slots)
        if not slots:
            self._build(1 << max(4, (len(self.content) // 3).bit_length()))

    def _build(self, buckets: int) -> None:
        self.filter = CuckooFilter(buckets)
        if not all(map(self.filter.insert, self.content)):
            self._build(2 * buckets)

    def add(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        """A text that is live keeps its document; copies are added up."""
        if digest in self.filter and (known := self.content.get(digest)):
            self.content[digest] = (known[0] if known[0] is not None else doc_id, known[1] + copies)
            return
        self.content[digest] = (doc_id, copies)
        if not self.filter.insert(digest):
            self._build(2 * (self.filter.mask + 1))

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.content.pop(digest, None):
            self.filter.delete(digest)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; a null text is an empty one."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def _shard_of(digest: Column, shards: int) -> Column:
    """By the digest's last bytes, which its fingerprint and buckets don't use."""
    return F.conv(F.hex(F.substring(digest, -4, 4)), 16, 10).cast("long").bitwiseAND(shards - 1).cast("int")


_NO_ID = np.iinfo(np.int64).min
_UPDATED = """shard int, shards int, digest binary, share int, keep_id long, group_size long,
slots binary, digests binary, keep_ids binary, sizes binary"""


def _load(state: pd.DataFrame, shard: int, shards: int) -> Shard:
    """The stored shard; if the index has more shards than when it was stored, this one's part of it."""
    if not len(state):
        return Shard()
    row = state.iloc[0]
    digests = [row.digests[at : at + 32] for at in range(0, len(row.digests), 32)]
    ids = (None if i == _NO_ID else i for i in np.frombuffer(row.keep_ids, np.int64).tolist())
    content = dict(zip(digests, zip(ids, np.frombuffer(row.sizes, np.int64).tolist(), strict=True), strict=True))
    if row.shards == shards:
        return Shard(content, row.slots)
    return Shard({d: c for d, c in content.items() if int.from_bytes(d[-4:], "big") & (shards - 1) == shard})


def _update(shards: int):
    def run(key: tuple, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        shard = _load(state, key[0], shards)
        digests = list(map(bytes, changes["digest"]))
        ids = [None if pd.isna(i) else int(i) for i in changes["first_id"]]
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        for i in order:
            if changes["copies"].iat[i]:
                shard.add(digests[i], ids[i], int(changes["copies"].iat[i]))
            else:
                shard.remove(digests[i])
        live = [shard.content.get(digest, (None, 0)) for digest in digests]
        found = pd.DataFrame({"digest": digests, "share": changes["share"], "keep_id": [k for k, _ in live], "group_size": [n for _, n in live]})
        stored = {
            "slots": shard.filter.slots.tobytes(),
            "digests": b"".join(shard.content),
            "keep_ids": np.array([_NO_ID if k is None else k for k, _ in shard.content.values()], np.int64).tobytes(),
            "sizes": np.array([n for _, n in shard.content.values()], np.int64).tobytes(),
        }
        out = pd.concat([found.astype({"keep_id": "Int64"}), pd.DataFrame([stored])])
        return out.assign(shard=key[0], shards=shards)

    return run


def _versions(spark: SparkSession, folder: str) -> int:
    """How many complete versions the index has."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/updated/_SUCCESS")
    return len(done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or [])


def _write_version(
    documents: DataFrame, folder: str, *, remove: bool, id_col: str, text_col: str, shares: int, shard_digests: int
) -> DataFrame:
    """Store the next version of the index and return the documents with what it says about their texts."""
    spark = documents.sparkSession
    number = _versions(spark, folder)
    here = f"{folder}/version={number}"
    # A text may be in a large part of all documents: its copies are counted in shares, dealt by document.
    named = documents.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"))
    named = named.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    named.write.mode("overwrite").parquet(f"{here}/documents")
    named = spark.read.parquet(f"{here}/documents")

    empty = spark.createDataFrame([], _UPDATED)
    state = spark.read.schema(_UPDATED).parquet(f"{folder}/version={number - 1}/updated") if number else empty
    state = state.where("slots is not null").select("shard", "shards", "slots", "digests", "keep_ids", "sizes")
    before = state.agg(F.max("shards"), F.sum(F.length("digests") / 32)).first() if number else (None, None)
    shards = max(64, before[0] or 0)
    while shards * shard_digests < named.count() + (before[1] or 0):
        shards *= 2
    state = state.withColumn("shard", F.explode(F.sequence("shard", F.lit(shards - 1), "shards")))

    copies = F.lit(0) if remove else F.count(F.lit(1))
    changes = named.groupBy("digest", "share").agg(F.min("id").alias("first_id"), copies.cast("long").alias("copies"))
    changes = changes.withColumn("shard", _shard_of(F.col("digest"), shards))
    updated = changes.groupBy("shard").cogroup(state.groupBy("shard")).applyInPandas(_update(shards), _UPDATED)
    updated.write.mode("overwrite").parquet(f"{here}/updated")
    found = spark.read.schema(_UPDATED).parquet(f"{here}/updated").where("digest is not null")
    return named.join(found.select("digest", "share", "keep_id", "group_size"), ["digest", "share"])


def add_documents(
    documents: DataFrame,
    folder: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shares: int = 32,
    shard_digests: int = 50_000,
) -> DataFrame:
    """Insert texts into the index in ``folder`` (a new one, if there is none) and tell which of them are copies.

    Returns a row for each document: the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are
    equal if they are the same with every run of white space as one space; a null text is an empty one. Of
    equal texts the document with the smallest id stays; one that an earlier call added stays in any case, and its
    copies count in ``group_size``.

    Ids are whole numbers. Rows that share an id share its fate. A row without an id stays only if no equal text has
    one; ``keep_id`` is null then. Other columns are ignored; an empty table gives no rows and leaves the index as
    it was. ``shard_digests`` bounds the digests a task holds on average. Each call writes a new version
    of the index beside the old one, which counts once it is complete.
    """
    folder = folder or new_work_dir(documents.sparkSession, "text-index")
    found = _write_version(
        documents, folder, remove=False, id_col=id_col, text_col=text_col, shares=shares, shard_digests=shard_digests
    )
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def remove_documents(
    documents: DataFrame, folder: str, *, text_col: str = "text", shares: int = 32, shard_digests: int = 50_000
) -> None:
    """Delete the texts of ``documents`` from the index, with all their copies; unknown texts change nothing.

    A text that is added again later counts as new.
    """
    numbered = documents.select(F.xxhash64(text_col).alias("id"), F.col(text_col).alias("text"))
    _write_version(numbered, folder, remove=True, id_col="id", text_col="text", shares=shares, shard_digests=shard_digests)
