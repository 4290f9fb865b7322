"""Exact deduplication using an index of cuckoo filters over text digests.

Two texts are duplicates if their content (the text with whitespace removed) is identical. The index is partitioned
into buckets by the leading bits of the content's SHA-256, with one cuckoo filter per bucket.

- A filter miss means the text is definitely new, so it is inserted without a lookup in the store.
- A filter hit is looked up in the bucket's stored keys to rule out false positives, and is then compared with
  the content stored under that key. Texts that miss are not shuffled.
- A filter that overflows is rebuilt at a larger size from the bucket's stored keys.
- Deleting a text removes its fingerprint from the filter, so it is treated as new again.

Buckets split as the index grows, which bounds the number of keys a task holds. Duplicates are pre-aggregated before
each shuffle, so even a text that makes up a third of the corpus reaches its bucket about once per input partition.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.llm.bloom import bloom_prefilter
from foldspar.llm.cuckoo import CuckooFilter
from foldspar.llm.rows import filter_kept_rows, map_rows, row_identity
from foldspar.llm.text import ascii_lower, column, text_or_empty, without_white_space
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import pin, create_small_dataframe
from foldspar.sources.workspace import Workspace

# Record roles, in the order a bucket processes them.
_FILTER, _STORED, _ARRIVAL, _DELETION = range(4)

_ENTRY_SCHEMA = (
    "digest binary, length int, keep_id bigint, text_hash bigint, group_size bigint"
)
_RECORD_SCHEMA = f"bucket bigint, role int, slots binary, {_ENTRY_SCHEMA}"
_TABLE_SCHEMAS = {
    "entries": _ENTRY_SCHEMA,
    "filters": "bucket bigint, slots binary",
    "contents": "digest binary, content string",
}
_MERGE_BUFFER_KEYS = 100_000


class _Entry(NamedTuple):
    """Index entry for a distinct text: its digest, its canonical row's length and identity, and its row count."""

    digest: bytes | None = None
    length: int | None = None
    keep_id: int | None = None
    text_hash: int | None = None
    group_size: int | None = None

    def merged(self, other: "_Entry") -> "_Entry":
        canonical = min(
            self,
            other,
            key=lambda e: (-e.length, e.keep_id is None, e.keep_id, e.text_hash),
        )
        return canonical._replace(group_size=self.group_size + other.group_size)


class _Bucket:
    """Mutable state of one bucket within a task. Only stored entries that match an incoming record are loaded.

    That is enough to continue after an overflow, but a restored filter is then marked ``incomplete``.
    """

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.restored = False
        self.incomplete = False
        self.entries: dict[bytes, _Entry] = {}

    def apply(self, role: int, slots: bytes | None, entry: _Entry) -> None:
        digest = entry.digest
        if role == _FILTER:
            self.filter, self.restored = CuckooFilter(slots), True
        elif role == _STORED:
            self.entries[digest] = entry
        elif role == _DELETION:
            self.filter.remove(digest)
        elif digest in self.filter and digest in self.entries:
            self.entries[digest] = self.entries[digest].merged(entry)
        else:
            self.entries[digest] = entry
            if not self.filter.add(digest):
                self.filter, self.incomplete = (
                    self.filter.resized(self.entries),
                    self.restored,
                )


def _preaggregate_duplicates(rows: Iterator[tuple]) -> Iterator[_Entry]:
    buffer: dict[bytes, _Entry] = {}
    for entry in map(_Entry._make, rows):
        existing = buffer.get(entry.digest)
        buffer[entry.digest] = existing.merged(entry) if existing else entry
        if len(buffer) == _MERGE_BUFFER_KEYS:
            yield from buffer.values()
            buffer = {}
    yield from buffer.values()


def _update_buckets(records: Iterator[tuple]) -> Iterator[tuple]:
    for bucket_id, bucket_records in groupby(records, itemgetter(0)):
        bucket = _Bucket()
        for _, role, slots, *entry in bucket_records:
            bucket.apply(role, slots, _Entry(*entry))
        yield bucket_id, _FILTER, (
            None if bucket.incomplete else bucket.filter.to_bytes()
        ), *_Entry()
        yield from (
            (bucket_id, _STORED, None, *entry) for entry in bucket.entries.values()
        )


def _probe_buckets(records: Iterator[tuple]) -> Iterator[tuple]:
    for _, bucket_records in groupby(records, itemgetter(0)):
        cuckoo_filter = CuckooFilter()
        for _, role, slots, digest, *_ in bucket_records:
            if role == _FILTER:
                cuckoo_filter = CuckooFilter(slots)
            elif digest in cuckoo_filter:
                yield (digest,)


def _with_content(docs: DataFrame, text: str, *extra_cols: Column) -> DataFrame:
    """Select each row's ``digest`` and ``content``, using a generator so that filters do not recompute them."""

    def build_digest_struct(content: Column) -> Column:
        return F.struct(
            F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content")
        )

    return docs.select(
        F.inline(
            F.transform(
                F.array(without_white_space(text_or_empty(text))), build_digest_struct
            )
        ),
        *extra_cols,
    )


def _compute_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return a materialized DataFrame of each row's ``digest``, ``length`` and ``identity``."""
    metadata_cols = [
        F.length(text_or_empty(text)).alias("length"),
        row_identity(key, text).alias("identity"),
    ]
    return pin(_with_content(docs, text, *metadata_cols).drop("content"))


def _flag_duplicates(digests: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    is_canonical = F.expr("identity.id <=> keep_id AND identity.text_hash = text_hash")
    return lookup(digests, entries.drop("length"), ["digest"]).select(
        F.col("identity.id").alias(key),
        "keep_id",
        F.zeroifnull("group_size").alias("group_size"),
        (F.isnull("group_size") | is_canonical).alias("kept"),
        ascii_lower(F.hex("digest")).alias("text_sha256"),
        "identity",
    )


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the distinct texts seen so far. Each update returns a new index and leaves this one valid.

    ``entries`` has one row per indexed text, and ``filters`` one for each of the ``2 ** bits`` buckets in use. A
    bucket holds up to about ``bucket_keys`` keys. ``contents`` reads from the inserted documents until the index is
    saved. With ``compare_text`` disabled it stays empty, and filter hits are confirmed by the full SHA-256 alone.
    """

    entries: DataFrame
    filters: DataFrame
    contents: DataFrame
    compare_text: bool
    bucket_keys: int
    bits: int = 0
    inserted_rows: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, compare_text: bool = True, bucket_keys: int = 1024
    ) -> "DigestIndex":
        return cls(
            *[
                create_small_dataframe(spark, [], schema)
                for schema in _TABLE_SCHEMAS.values()
            ],
            compare_text,
            bucket_keys,
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str = "digest_index") -> "DigestIndex":
        """Load the latest version of the index saved under ``name``."""
        version = workspace.require(name)
        return cls(
            *[
                workspace.spark.read.parquet((version.folder / table).path)
                for table in _TABLE_SCHEMAS
            ],
            **version.facts,
        )

    def save(self, workspace: Workspace, name: str = "digest_index") -> "DigestIndex":
        """Save the index as a single version, storing each indexed text's content once, and return it reloaded."""
        live_contents = self.contents.dropDuplicates(["digest"]).join(
            self.entries.hint("merge"), "digest", "left_semi"
        )
        state = vars(self) | {"contents": live_contents}
        with workspace.new_version(name) as version:
            for table in _TABLE_SCHEMAS:
                (version.folder / table).write_table(state.pop(table))
            version.facts.update(state)
        return self.load(workspace, name)

    def insert(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> "DigestIndex":
        """Insert documents with integer keys. Not idempotent: reinserted rows are counted again."""
        return self._insert(
            _compute_digests(docs, key, text), _with_content(docs, text)
        )

    def delete(self, docs: DataFrame, text: str = "text") -> "DigestIndex":
        """Delete these texts and all their duplicates from the index. Texts that are not indexed are ignored."""
        matched, unmatched = self._split_by_hits(
            _with_content(docs, text).select("digest").distinct()
        )
        _, filters = self._apply({_FILTER: self.filters, _DELETION: matched})
        return replace(self, entries=unmatched, filters=filters)

    def match(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Look up each row and return its key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity``.

        A text that is not in the index has a null ``keep_id`` and a ``group_size`` of 0, and is kept.
        """
        digests = _compute_digests(docs, key, text)
        matched, _ = self._split_by_hits(digests.select("digest").distinct())
        return _flag_duplicates(digests, matched, key)

    def _insert(self, digests: DataFrame, contents: DataFrame) -> "DigestIndex":
        rows = digests.selectExpr(
            "digest", "length", "bigint(identity.id)", "identity.text_hash", "1L"
        )
        incoming = map_rows(rows, _preaggregate_duplicates, _ENTRY_SCHEMA)
        index = self._with_room_for(digests.count())
        if self.inserted_rows:
            matched, unmatched = index._split_by_hits(
                digests.select("digest").distinct()
            )
            upserted, filters = index._apply(
                {_FILTER: index.filters, _STORED: matched, _ARRIVAL: incoming}
            )
            index = replace(
                index, entries=unmatched.unionByName(upserted), filters=filters
            )._with_complete_filters()
        else:
            upserted, filters = index._apply({_ARRIVAL: incoming})
            index = replace(index, entries=upserted, filters=filters)
        if self.compare_text:
            index = replace(index, contents=self.contents.unionByName(contents))
            index._compare_contents(upserted.filter("group_size > 1"))
        return index

    def _with_room_for(self, rows: int) -> "DigestIndex":
        """Resize the index for ``rows`` more rows. If the buckets split, rebuild their filters from the stored keys."""
        total_rows = self.inserted_rows + rows
        resized = replace(
            self,
            bits=(total_rows // self.bucket_keys).bit_length(),
            inserted_rows=total_rows,
        )
        if resized.bits == self.bits or not self.inserted_rows:
            return resized
        return replace(resized, filters=resized._filters_of(self.entries))

    def _with_complete_filters(self) -> "DigestIndex":
        """Rebuild the filters that overflowed, without shuffling the keys of other buckets."""
        overflowed = self.filters.filter("slots IS NULL").select("bucket")
        if overflowed.isEmpty():
            return self
        keys = lookup(
            self._with_bucket(self.entries), overflowed, ["bucket"], "left_semi"
        )
        return replace(
            self, filters=self.filters.dropna().union(self._filters_of(keys))
        )

    def _compare_contents(self, hits: DataFrame) -> None:
        """Check for hash collisions: raise if any digest in ``hits`` maps to more than one distinct content."""
        grouped = bloom_prefilter(self.contents, hits, ["digest"]).groupBy("digest")
        collisions = grouped.agg(
            F.expr("min(content) != max(content) AS differ")
        ).filter("differ")
        if digest := collisions.agg(F.min("digest")).first()[0]:
            raise ValueError(
                f"different contents share the digest {digest.hex()}; the index is damaged"
            )

    def _split_by_hits(self, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the entries into those that match ``digests`` and the rest. Only filter hits are looked up."""
        records = self._by_bucket({_FILTER: self.filters, _ARRIVAL: digests})
        hits = pin(map_rows(records, _probe_buckets, "digest binary"))
        return lookup(self.entries, hits, ["digest"], "left_semi"), lookup(
            self.entries, hits, ["digest"], "left_anti"
        )

    def _filters_of(self, entries: DataFrame) -> DataFrame:
        return self._apply({_ARRIVAL: entries.select("digest")})[1]

    def _apply(
        self, records_by_role: Mapping[int, DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the records to their buckets. Return the loaded or upserted entries and the buckets' filters."""
        results = pin(
            map_rows(self._by_bucket(records_by_role), _update_buckets, _RECORD_SCHEMA)
        )
        entries, filters = (
            results.filter(F.col("role") == role) for role in (_STORED, _FILTER)
        )
        return entries.select(*_Entry._fields), filters.select("bucket", "slots")

    def _by_bucket(self, records_by_role: Mapping[int, DataFrame]) -> DataFrame:
        """Union the records of all roles, repartition by bucket, and sort each bucket's records by role."""
        records = create_small_dataframe(self.entries.sparkSession, [], _RECORD_SCHEMA)
        for role, rows in records_by_role.items():
            bucketed = rows if role == _FILTER else self._with_bucket(rows)
            records = records.unionByName(
                bucketed.withColumn("role", F.lit(role)), allowMissingColumns=True
            )
        return records.repartition("bucket").sortWithinPartitions(
            "bucket", "role", "digest"
        )

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast(
            "bigint"
        )
        return rows.withColumn("bucket", F.shiftright(digest_prefix, 56 - self.bits))


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", compare_text: bool = True
) -> DataFrame:
    """Index a corpus and flag its duplicate rows, returning the same columns as :meth:`DigestIndex.match`.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest key, nulls last.
    Null, empty and blank texts are all equal. Repeats of one row count towards ``group_size`` and get the same flag.
    Other columns are not read, and empty input produces empty output.
    """
    digests = _compute_digests(docs, key, text)
    index = DigestIndex.empty(docs.sparkSession, compare_text)._insert(
        digests, _with_content(docs, text)
    )
    # A unique text is its own canonical row, so only entries with duplicates are joined back.
    flagged = _flag_duplicates(digests, index.entries.filter("group_size > 1"), key)
    keep_id = F.when(F.col("group_size") == 0, column(key).cast("bigint")).otherwise(
        F.col("keep_id")
    )
    return flagged.withColumns(
        {"keep_id": keep_id, "group_size": F.greatest("group_size", F.lit(1))}
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", compare_text: bool = True
) -> DataFrame:
    """Return one unchanged row per distinct text, as selected by :func:`find_exact_duplicates`."""
    return filter_kept_rows(
        docs,
        find_exact_duplicates(docs, key, text, compare_text).filter("group_size > 1"),
        key,
        text,
    )
