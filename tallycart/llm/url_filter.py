"""URL allowlists and blocklists, stored as a sorted, memory-mapped array of 64-bit digests.

A rule is a host followed by a path prefix, such as ``example.com/en/``. The index consists of three flat files
that Spark copies once to each executor, where all Python workers share the mapped memory. Millions of rules
therefore use no heap, and the web pages being filtered are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.llm.documents import unique_column_name
from tallycart.runtime import materialize, unique_shared_path, ship_library
from tallycart.sources import files

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Index files: sorted digests, entry end offsets, and entries formatted as "<verdict> <rule>".
_INDEX_DTYPES = {"digests": "<i8", "ends": "<i8", "entries": "u1"}
_RULES_PER_TASK = 500_000


@dataclass(frozen=True)
class RuleIndex:
    """A handle to the index files on the executors, with the host label counts and path lengths used by the rules."""

    name: str
    size: int
    host_labels: tuple[int, ...]
    path_lengths: tuple[int, ...]

    def entries(self, lookup_keys: np.ndarray) -> Iterator[tuple[int, str]]:
        """Yield ``(key index, entry)`` for every entry whose digest matches a lookup key. Runs on executors."""
        if not self.size:
            return
        digests, end_offsets, entries = (
            np.memmap(SparkFiles.get(f"{self.name}.{suffix}"), dtype, "r")
            for suffix, dtype in _INDEX_DTYPES.items()
        )
        left = np.searchsorted(digests, lookup_keys, "left")
        right = np.searchsorted(digests, lookup_keys, "right")
        for key_index in np.flatnonzero(left < right):
            for i in range(left[key_index], right[key_index]):
                yield key_index, entries[
                    end_offsets[i - 1] if i else 0 : end_offsets[i]
                ].tobytes().decode()


def build_rule_index(rules: DataFrame, max_bytes: int = 16 << 30) -> RuleIndex:
    """Build an index from a table of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    Paths must start with ``/``; a null or empty path matches every path. Rules without a host are ignored, and
    ``block`` takes precedence if a rule has both verdicts. Spark hashes and sorts the rules, which are streamed to
    the files one partition at a time. The index must fit on each executor's disk, so exceeding ``max_bytes``
    raises ``ValueError``.
    """
    spark = rules.sparkSession
    normalized = rules.withColumns(
        {"host": _lower_ascii(F.col("host")), "path": F.coalesce("path", F.lit(""))}
    )
    deduplicated = materialize(
        normalized.select("host", "path", "verdict")
        .filter(F.col("host") != "")
        .distinct()
    )
    rule = F.concat("host", "path")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("path").rlike(r"^(/|\z)")
        & ~F.col("host").contains("/")
    )
    rule_count, valid_count, index_bytes, label_counts, path_lengths = deduplicated.agg(
        F.count("*"),
        F.count_if(is_valid),
        F.sum(F.octet_length(rule) + 22),
        F.collect_set(_label_count(F.col("host"))),
        F.collect_set(F.length("path")),
    ).first()
    if valid_count < rule_count:
        raise ValueError(
            f"{rule_count - valid_count} rules lack a plain host, a path starting with '/', or a verdict."
        )
    if rule_count and index_bytes > max_bytes:
        raise ValueError(
            f"The rule index would take {index_bytes} bytes on each executor; the limit is {max_bytes}."
        )

    index = RuleIndex(
        f"url-rules-{uuid.uuid4().hex}",
        rule_count,
        tuple(sorted(label_counts)),
        tuple(sorted(path_lengths)),
    )
    entries = deduplicated.select(
        _digest(rule).alias("digest"), F.concat_ws(" ", "verdict", rule).alias("entry")
    )
    sorted_entries = entries.repartitionByRange(
        rule_count // _RULES_PER_TASK + 1, "digest"
    ).sortWithinPartitions("digest")
    ship_library(spark)
    _publish_index(
        index,
        sorted_entries.mapInArrow(
            _serialize_entries, "digests binary, lengths binary, entries binary"
        ),
    )
    return index


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and its ``verdict``.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The longest rule
    wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A URL that is null or has no ``://`` gets an empty host and path. Existing columns with these names are replaced.
    """

    @F.arrow_udf("string")
    def find_best_match(
        hosts: pa.Array, paths: pa.Array, lookup_keys: pa.Array
    ) -> pa.Array:
        row_indices = lookup_keys.value_parent_indices().to_numpy()
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(hosts))]
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        for key_index, entry in index.entries(lookup_keys.flatten().to_numpy()):
            row = row_indices[key_index]
            verdict, _, rule = entry.partition(" ")
            host = rule.partition("/")[0]
            if f".{hosts[row]}".endswith(f".{host}") and paths[row].startswith(
                rule[len(host) :]
            ):
                matches_by_row[row].append(
                    (len(rule), len(host), verdict == BLOCK, entry)
                )
        return pa.array(
            [max(matches)[-1] if matches else None for matches in matches_by_row],
            pa.string(),
        )

    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    url_parts = {
        "host": _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)),
        "path": F.regexp_extract(url, _URL_PATTERN, 2),
    }
    keys_col = unique_column_name(pages, "probes")
    entry_col = unique_column_name(pages, "entry")
    # A one-row generator keeps the array functions out of the UDF's arguments, where Spark cannot evaluate them.
    digests = F.explode(
        F.array(_build_lookup_keys(F.col("host"), F.col("path"), index))
    )
    keyed_pages = pages.withColumns(url_parts).withColumn(keys_col, digests)
    matched_pages = keyed_pages.withColumn(
        entry_col, F.split(find_best_match("host", "path", keys_col), " ", 2)
    )
    result_cols = {
        "rule": F.get(entry_col, 1),
        "verdict": F.coalesce(F.get(entry_col, 0), F.lit(default)),
    }
    return matched_pages.withColumns(result_cols).drop(keys_col, entry_col)


def _build_lookup_keys(host: Column, path: Column, index: RuleIndex) -> Column:
    """Hash each combination of domain suffix and path prefix, using only label counts and lengths in the index."""

    def filter_at_most(values: tuple[int, ...], limit: Column) -> Column:
        return F.filter(
            F.lit(list(values)).cast("array<int>"), lambda value: value <= limit
        )

    def build_domain_keys(label_count: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -label_count)
        lengths = filter_at_most(index.path_lengths, F.length(path))
        return F.transform(
            lengths, lambda length: _digest(F.concat(domain, F.left(path, length)))
        )

    return F.flatten(
        F.transform(
            filter_at_most(index.host_labels, _label_count(host)), build_domain_keys
        )
    )


def _digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _serialize_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entry"].cast(pa.binary()).to_pylist()
        lengths = np.array([len(entry) for entry in entries], "<i8")
        digests = batch["digest"].to_numpy().astype("<i8")
        yield pa.record_batch(
            {
                "digests": [digests.tobytes()],
                "lengths": [lengths.tobytes()],
                "entries": [b"".join(entries)],
            }
        )


def _publish_index(index: RuleIndex, serialized_batches: DataFrame) -> None:
    """Write the index to shared storage and distribute it to executors, including those added later."""
    spark = serialized_batches.sparkSession
    folder = unique_shared_path(spark, "url-rules")
    paths = [
        files.qualify_path(spark, files.join(folder, f"{index.name}.{suffix}"))
        for suffix in _INDEX_DTYPES
    ]
    with ExitStack() as stack:
        write_digests, write_end_offsets, write_entries = (
            stack.enter_context(files.new_file(spark, path)) for path in paths
        )
        offset = 0
        for digests, lengths, entries in serialized_batches.toLocalIterator(
            prefetchPartitions=True
        ):
            write_digests(digests)
            write_end_offsets(
                (offset + np.frombuffer(lengths, "<i8").cumsum()).tobytes()
            )
            write_entries(entries)
            offset += len(entries)
    for path in paths:
        spark.sparkContext.addFile(path)
